WITH pushes AS (SELECT *, {{dashboard_day}} AS day FROM push_detail WHERE repo_id IS NOT NULL),
hashes AS (
  SELECT *, min(day) OVER (PARTITION BY repo_id, sha) AS first_day
  FROM (SELECT repo_id, day, unnest(commit_shas) AS sha FROM pushes)
)
SELECT repo_id, day, count(event_id) AS push_count, CAST(sum(commit_count) AS BIGINT) AS commit_count,
       count(DISTINCT ref) AS branch_count, count(DISTINCT sha) AS unique_commit_count,
       count(DISTINCT sha) FILTER (day = first_day) AS new_commit_count
FROM (FROM pushes UNION ALL BY NAME FROM hashes) GROUP BY 1, 2
