count(*) AS event_count, count(DISTINCT actor_id) AS developer_count, count(DISTINCT repo_id) AS repo_count
