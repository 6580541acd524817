SELECT 'PushEvent' AS type, event_id FROM push_detail
UNION ALL SELECT 'WatchEvent', event_id FROM watch_detail
UNION ALL SELECT 'ForkEvent', event_id FROM fork_detail
UNION ALL SELECT 'IssuesEvent', event_id FROM issues_detail
UNION ALL SELECT 'PullRequestEvent', event_id FROM pull_request_detail
