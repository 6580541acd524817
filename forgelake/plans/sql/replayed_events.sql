WITH parsed AS (
  SELECT id AS event_id, type, created_at, CASE WHEN json_valid(raw_event) THEN raw_event END AS doc
  FROM event_raw SEMI JOIN ({{raw_replay}}) USING (id)
), integers AS (
  SELECT event_id, map_from_entries(list((path, CASE
           WHEN value IN ('true', 'false') THEN CAST(value = 'true' AS BIGINT)
           WHEN regexp_full_match(value, '-?\d+|" *[+-]?\d+ *"') THEN TRY_CAST(trim(value, '" ') AS BIGINT)
           ELSE TRY_CAST(trunc(TRY_CAST(value AS DOUBLE)) AS BIGINT) END))) AS integer_at
  FROM (
    SELECT event_id, path, CAST(json_extract(doc, '$.' || path) AS VARCHAR) AS value
    FROM parsed, unnest([
      'repo.id', 'actor.id', 'payload.push_id', 'payload.distinct_size', 'payload.forkee.id', 'payload.issue.id',
      'payload.issue.number', 'payload.issue.comments', 'payload.pull_request.id', 'payload.pull_request.number',
      'payload.pull_request.additions', 'payload.pull_request.deletions', 'payload.pull_request.changed_files',
      'payload.pull_request.commits', 'payload.pull_request.review_comments']) AS paths(path)
  )
  GROUP BY event_id
)
SELECT *, integer_at['repo.id'] AS repo_id, doc ->> '$.repo.name' AS repo_name,
       integer_at['actor.id'] AS actor_id, doc ->> '$.actor.login' AS actor_login,
       doc ->> '$.payload.action' AS action,
       CASE WHEN regexp_matches(doc ->> '$.payload.pull_request.merged_at', '^\d{4}-\d\d-\d\dT\d\d:\d\d')
            THEN TRY_CAST(doc ->> '$.payload.pull_request.merged_at' AS TIMESTAMPTZ) END AS merged_at,
       type = 'PullRequestEvent' AND merged_at IS NULL
         AND coalesce(CAST(doc -> '$.payload.pull_request.merged_at' AS VARCHAR), 'null')
             NOT IN ('null', 'false', '0', '""', '[]', '{}') AS is_malformed,
       is_malformed OR event_id NOT IN (SELECT id FROM event_fact) AS is_refused,
       TIMESTAMPTZ '2025-03-19 00:30:00+00' AS parsed_at
FROM parsed JOIN integers USING (event_id)
