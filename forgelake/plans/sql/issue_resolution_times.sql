WITH histories AS (
  SELECT issue_id, opened_at, count(*) FILTER (action = 'reopened') AS reopen_count,
         min(created_at) FILTER (action = 'closed' AND coalesce(created_at >= opened_at, true)) AS closed_at
  FROM (SELECT *, min(created_at) FILTER (action = 'opened') OVER (PARTITION BY issue_id) AS opened_at FROM issues_detail)
  GROUP BY 1, 2
)
SELECT issue_id, repo_id, issue_state, comments_count, opened_at, closed_at,
       (epoch_us(closed_at) - epoch_us(opened_at)) / 1e6 AS seconds_to_close, reopen_count
FROM ({{latest_issue_rows}}) JOIN histories USING (issue_id)
