SELECT count(DISTINCT actor_id) AS today_developer_count, count(DISTINCT repo_id) AS today_repo_count
FROM event_fact WHERE created_at >= TIMESTAMPTZ '2025-03-16 16:00:00+00'
