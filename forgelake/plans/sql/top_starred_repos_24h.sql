SELECT repo_id, repo_name, count(*) AS star_count, count(DISTINCT actor_id) AS starring_developer_count,
       max(created_at) AS latest_star_at
FROM event_fact WHERE {{in_last_24_hours}} AND type = 'WatchEvent' AND action = 'started' AND repo_id IS NOT NULL
GROUP BY ALL ORDER BY 3 DESC, 5 DESC, 1, 2 LIMIT 100
