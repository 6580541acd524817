WITH hours(archive_hour) AS (
  SELECT unnest([TIMESTAMPTZ '2025-03-03 20:00:00+00', TIMESTAMPTZ '2025-03-09 06:00:00+00'])
  UNION FROM generate_series(TIMESTAMPTZ '2025-03-11 00:00:00+00', TIMESTAMPTZ '2025-03-18 05:00:00+00', INTERVAL 1 HOUR)
  UNION FROM generate_series(TIMESTAMPTZ '2025-03-18 00:00:00+00', TIMESTAMPTZ '2025-03-18 23:00:00+00', INTERVAL 1 HOUR)
  UNION SELECT archive_hour FROM ingest_log WHERE status = 'failed'
)
SELECT archive_hour,
       strftime(timezone('UTC', archive_hour), 'https://archive.example.test/%Y-%m-%d-%-H.json.gz') AS archive_url,
       archive_hour NOT IN ({{loaded_hours}}) AS pending
FROM hours
