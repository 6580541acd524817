SELECT event_id, repo_id, repo_name, actor_id, actor_login, created_at, action,
       integer_at['payload.pull_request.id'] AS pull_request_id,
       TRY_CAST(integer_at['payload.pull_request.number'] AS INT) AS pull_request_number,
       doc ->> '$.payload.pull_request.title' AS pull_request_title,
       doc ->> '$.payload.pull_request.state' AS pull_request_state,
       doc ->> '$.payload.pull_request.user.login' AS pull_request_author_login,
       TRY_CAST(doc ->> '$.payload.pull_request.merged' AS BOOLEAN) AS merged, merged_at,
       TRY_CAST(integer_at['payload.pull_request.additions'] AS INT) AS additions,
       TRY_CAST(integer_at['payload.pull_request.deletions'] AS INT) AS deletions,
       TRY_CAST(integer_at['payload.pull_request.changed_files'] AS INT) AS changed_files,
       TRY_CAST(integer_at['payload.pull_request.commits'] AS INT) AS commits_count,
       TRY_CAST(integer_at['payload.pull_request.review_comments'] AS INT) AS review_comments_count,
       CAST(coalesce(json_array_length(doc, '$.payload.pull_request.requested_reviewers'), 0) AS INT)
         AS requested_reviewers_count,
       parsed_at
FROM ({{replayed_events}}) WHERE type = 'PullRequestEvent' AND NOT is_malformed
