SELECT * REPLACE (coalesce(raw_inserted_count, 0) AS raw_inserted_count) FROM ingest_log
