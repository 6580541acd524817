SELECT event_id, repo_id, repo_name, actor_id, actor_login, created_at, integer_at['payload.push_id'] AS push_id,
       doc ->> '$.payload.ref' AS ref, doc ->> '$.payload.head' AS head, doc ->> '$.payload.before' AS before,
       len(commit_shas) AS commit_count, TRY_CAST(integer_at['payload.distinct_size'] AS INT) AS distinct_commit_count,
       commit_shas, parsed_at
FROM (
  SELECT *, coalesce([sha FOR sha IN json_extract_string(doc, '$.payload.commits[*].sha') IF sha <> ''], []) AS commit_shas
  FROM ({{replayed_events}}) WHERE type = 'PushEvent'
)
