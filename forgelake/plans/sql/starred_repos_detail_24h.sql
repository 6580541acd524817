SELECT repo_id, repo_name, count(*) AS star_count, count(DISTINCT actor_id) AS starring_developer_count,
       max(created_at) AS latest_star_at
FROM watch_detail WHERE {{in_last_24_hours}} AND action = 'started'
GROUP BY ALL ORDER BY 3 DESC, 5 DESC, 1, 2 LIMIT 100
