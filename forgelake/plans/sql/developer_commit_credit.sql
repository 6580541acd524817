WITH hashes AS (
  SELECT actor_id, sha, row_number() OVER (PARTITION BY sha ORDER BY created_at, event_id) = 1 AS is_first,
         count(DISTINCT repo_id) OVER (PARTITION BY sha) AS repos
  FROM (SELECT * EXCLUDE (commit_shas), unnest(commit_shas) AS sha FROM push_detail)
)
SELECT actor_id, count(event_id) AS push_count, count(DISTINCT sha) AS pushed_commit_count,
       count(sha) FILTER (is_first) AS credited_commit_count,
       count(sha) FILTER (is_first AND repos > 1) AS spread_commit_count
FROM (FROM push_detail UNION ALL BY NAME FROM hashes) WHERE actor_id IS NOT NULL GROUP BY 1
