SELECT event_id, repo_id, repo_name, actor_id, actor_login, created_at, action, parsed_at
FROM ({{replayed_events}}) WHERE type = 'WatchEvent'
