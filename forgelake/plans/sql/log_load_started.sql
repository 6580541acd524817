WITH started AS (SELECT * FROM ({{hour_manifest}}) WHERE pending)
SELECT * FROM ({{conform_table}}) ANTI JOIN started USING (archive_hour)
UNION ALL
SELECT archive_hour, archive_url, 'running', 0, 0, 0, NULL, TIMESTAMPTZ '2025-03-19 00:30:00+00', NULL FROM started
