SELECT repo_id, {{dashboard_day}} AS day, arg_max(repo_name, (created_at, id)) AS repo_name, count(*) AS event_count,
       count(DISTINCT actor_id) AS developer_count, count(*) FILTER (type = 'PushEvent') AS push_count,
       count(*) FILTER (type = 'ForkEvent') AS fork_count, count(*) FILTER (type = 'IssuesEvent') AS issue_event_count,
       count(*) FILTER (type = 'PullRequestEvent') AS pull_request_event_count,
       count(*) FILTER (type = 'WatchEvent' AND action = 'started') AS star_count
FROM event_fact WHERE repo_id IS NOT NULL GROUP BY 1, 2
