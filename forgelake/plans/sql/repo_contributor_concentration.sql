WITH developers AS (
  SELECT repo_id, actor_id, sum(commit_count) AS commits FROM push_detail
  WHERE repo_id IS NOT NULL AND actor_id IS NOT NULL AND commit_count > 0 GROUP BY 1, 2
), ranked AS (
  SELECT *, sum(commits) OVER (PARTITION BY repo_id ORDER BY commits DESC, actor_id) AS reached,
         sum(commits) OVER (PARTITION BY repo_id) AS total
  FROM developers
)
SELECT repo_id, count(*) AS contributor_count, CAST(total AS BIGINT) AS commit_count,
       arg_min(actor_id, reached) AS top_actor_id, max(commits) / total AS top_share,
       count(*) FILTER (2 * reached < total) + 1 AS core_size
FROM ranked GROUP BY repo_id, total
