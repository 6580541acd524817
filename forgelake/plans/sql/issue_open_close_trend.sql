SELECT *, CAST(sum(net_change) OVER (PARTITION BY repo_id ORDER BY day) AS BIGINT) AS backlog_change
FROM (
  SELECT repo_id, {{dashboard_day}} AS day, count(*) FILTER (action = 'opened') AS opened_count,
         count(*) FILTER (action = 'closed') AS closed_count, count(*) FILTER (action = 'reopened') AS reopened_count,
         count(*) - 2 * closed_count AS net_change
  FROM issues_detail WHERE repo_id IS NOT NULL AND action IN ('opened', 'closed', 'reopened') GROUP BY 1, 2
)
