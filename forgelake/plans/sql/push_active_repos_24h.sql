SELECT repo_id, repo_name, count(*) AS push_event_count, CAST(sum(commit_count) AS BIGINT) AS commit_count,
       count(DISTINCT actor_id) AS developer_count, max(created_at) AS latest_push_at
FROM push_detail WHERE {{in_last_24_hours}}
GROUP BY ALL ORDER BY 4 DESC, 3 DESC, 6 DESC, 1, 2 LIMIT 100
