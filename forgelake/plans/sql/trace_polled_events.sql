WITH details AS (
    SELECT event_id, 'PushEvent' AS type, parsed_at FROM push_detail
    UNION ALL SELECT event_id, 'WatchEvent', parsed_at FROM watch_detail
    UNION ALL SELECT event_id, 'ForkEvent', parsed_at FROM fork_detail
    UNION ALL SELECT event_id, 'IssuesEvent', parsed_at FROM issues_detail
    UNION ALL SELECT event_id, 'PullRequestEvent', parsed_at FROM pull_request_detail
), polled AS (
    SELECT p.id, coalesce(r.type, f.type) AS type, coalesce(r.created_at, f.created_at) AS created_at,
           r.archive_hour, r.id IS NOT NULL AS has_raw, f.id IS NOT NULL AS has_fact,
           p.id IN (SELECT event_id FROM details) AS has_any_detail
    FROM (SELECT DISTINCT id FROM live_events) p
    LEFT JOIN event_raw r ON r.id = p.id
    LEFT JOIN event_fact f ON f.id = p.id
)
SELECT p.id,
       CASE WHEN NOT (has_raw OR has_fact OR has_any_detail) THEN 'unknown'
            WHEN NOT has_fact THEN 'missing_fact'
            WHEN d.event_id IS NOT NULL THEN 'replayed'
            WHEN p.type IN ('PushEvent', 'WatchEvent', 'ForkEvent', 'IssuesEvent', 'PullRequestEvent')
                THEN if(has_raw, 'awaiting_replay', 'raw_purged')
            ELSE 'loaded' END AS state,
       p.type, p.created_at, p.archive_hour, d.parsed_at
FROM polled p
LEFT JOIN details d ON d.event_id = p.id AND d.type = p.type
