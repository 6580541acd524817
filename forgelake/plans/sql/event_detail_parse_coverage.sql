SELECT raw.type, count(DISTINCT id) AS raw_event_count,
       count(*) FILTER (stored.type = 'PushEvent') AS push_detail_count,
       count(*) FILTER (stored.type = 'WatchEvent') AS watch_detail_count,
       count(*) FILTER (stored.type = 'ForkEvent') AS fork_detail_count,
       count(*) FILTER (stored.type = 'IssuesEvent') AS issues_detail_count,
       count(*) FILTER (stored.type = 'PullRequestEvent') AS pull_request_detail_count
FROM ({{raw_replay}}) AS raw LEFT JOIN ({{stored_detail_ids}}) AS stored ON id = event_id
GROUP BY 1
