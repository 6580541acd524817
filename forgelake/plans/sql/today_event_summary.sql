SELECT count(*) AS today_event_count, min(created_at) AS first_event_at, max(created_at) AS latest_event_at
FROM event_fact WHERE created_at >= TIMESTAMPTZ '2025-03-16 16:00:00+00'
