SELECT id, archive_hour, type, created_at, line AS raw_event, TIMESTAMPTZ '2025-03-19 00:30:00+00' AS ingested_at
FROM ({{first_deliveries}}) ANTI JOIN event_raw USING (id)
