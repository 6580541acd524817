SELECT actor_id, actor_login, count(*) AS event_count, count(DISTINCT repo_id) AS touched_repo_count,
       max(created_at) AS latest_event_at
FROM event_fact WHERE {{in_last_24_hours}} AND actor_id IS NOT NULL
GROUP BY ALL ORDER BY 3 DESC, 4 DESC, 5 DESC, 1, 2 LIMIT 100
