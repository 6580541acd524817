SELECT repo_id, repo_name, count(*) AS fork_count, count(DISTINCT actor_id) AS forking_developer_count,
       max(created_at) AS latest_fork_at
FROM fork_detail WHERE {{in_last_24_hours}}
GROUP BY ALL ORDER BY 3 DESC, 5 DESC, 1, 2 LIMIT 100
