"""Structured Streaming jobs that keep warehouse tables up to date.

Events can arrive days late and must still be counted, so no job uses a watermark. State is persisted in
partitioned tables, never in a state store. Every sink is idempotent when a batch is replayed, so a job
can be stopped at any time and resumed from its checkpoint.

Each job takes ``every``, a trigger interval such as ``"1 minute"``. If it is omitted, the job processes all
available data and then stops, which suits scheduled runs.
"""
