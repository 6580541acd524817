SELECT repo_id, CAST(coalesce(sum(commit_count), 0) AS BIGINT) AS commit_count,
       count(*) FILTER (source = 'watch' AND action = 'started') AS star_count,
       count(*) FILTER (source = 'fork') AS fork_count,
       count(*) FILTER (source = 'issue' AND action = 'opened') AS issues_opened,
       count(*) FILTER (source = 'pull' AND action = 'opened') AS pull_requests_opened,
       count(DISTINCT pull_request_id) FILTER (merged) AS pull_requests_merged, count(DISTINCT actor_id) AS developer_count
FROM (
  SELECT *, 'push' AS source FROM push_detail
  UNION ALL BY NAME SELECT *, 'watch' AS source FROM watch_detail
  UNION ALL BY NAME SELECT *, 'fork' AS source FROM fork_detail
  UNION ALL BY NAME SELECT *, 'issue' AS source FROM issues_detail
  UNION ALL BY NAME SELECT *, 'pull' AS source FROM pull_request_detail
)
WHERE {{in_last_24_hours}} AND repo_id IS NOT NULL GROUP BY repo_id
