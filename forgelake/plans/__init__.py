"""Ready-to-run plans over a snapshot folder. All plans except the loads take ``(spark, folder)``.

Plans only write to a working copy, never to the snapshot. The ``sql`` folder contains equivalent DuckDB
queries, which the tests use to verify plan results independently.
"""
