SELECT id, type, raw_event FROM event_raw
WHERE type IN ('PushEvent', 'WatchEvent', 'ForkEvent', 'IssuesEvent', 'PullRequestEvent')
