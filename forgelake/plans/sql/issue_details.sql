SELECT event_id, repo_id, repo_name, actor_id, actor_login, created_at, action,
       integer_at['payload.issue.id'] AS issue_id, TRY_CAST(integer_at['payload.issue.number'] AS INT) AS issue_number,
       doc ->> '$.payload.issue.title' AS issue_title, doc ->> '$.payload.issue.state' AS issue_state,
       doc ->> '$.payload.issue.user.login' AS issue_author_login,
       TRY_CAST(integer_at['payload.issue.comments'] AS INT) AS comments_count,
       CASE WHEN CAST(doc -> '$.payload.issue.labels' AS VARCHAR) NOT IN ('null', 'false', '0', '""', '{}')
            THEN CAST(doc -> '$.payload.issue.labels' AS VARCHAR) ELSE '[]' END AS labels,
       parsed_at
FROM ({{replayed_events}}) WHERE type = 'IssuesEvent'
