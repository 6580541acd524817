SELECT repo_id, repo_name, count(*) AS pull_request_event_count, {{action_columns}},
       count(nullif(merged, false)) AS merged_count, count(DISTINCT actor_id) AS developer_count,
       max(created_at) AS latest_pull_request_event_at
FROM pull_request_detail WHERE {{in_last_24_hours}}
GROUP BY ALL ORDER BY 3 DESC, 4 DESC, 8 DESC, 1, 2 LIMIT 100
