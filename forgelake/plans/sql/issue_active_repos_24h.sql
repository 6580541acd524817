SELECT repo_id, repo_name, count(*) AS issue_event_count, {{action_columns}},
       count(DISTINCT actor_id) AS developer_count, max(created_at) AS latest_issue_event_at
FROM issues_detail WHERE {{in_last_24_hours}}
GROUP BY ALL ORDER BY 3 DESC, 4 DESC, 7 DESC, 1, 2 LIMIT 100
