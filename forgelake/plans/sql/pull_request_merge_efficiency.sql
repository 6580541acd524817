WITH pull_requests AS (
  SELECT arg_max(repo_id, (created_at, event_id)) AS repo_id, bool_or(merged) AS is_merged,
         bool_or(merged OR action = 'closed') AS is_decided,
         (epoch_us(min(merged_at)) - epoch_us(min(created_at) FILTER (action = 'opened'))) / 1e6 AS wait
  FROM pull_request_detail WHERE pull_request_id IS NOT NULL GROUP BY pull_request_id
), repos AS (
  SELECT repo_id, count(*) AS pull_request_count, count(*) FILTER (is_decided) AS decided_count,
         count(*) FILTER (is_merged) AS merged_count, list_sort(list(wait) FILTER (is_merged AND wait >= 0)) AS waits
  FROM pull_requests WHERE repo_id IS NOT NULL GROUP BY 1
)
SELECT * EXCLUDE (waits), merged_count / nullif(decided_count, 0) AS merge_rate,
       waits[(len(waits) + 1) // 2] AS median_wait_seconds, waits[(9 * len(waits) + 9) // 10] AS p90_wait_seconds
FROM repos
