WITH daily AS (
  SELECT repo_id, {{dashboard_day}} AS day, count(*) FILTER (type = 'WatchEvent') AS star_count,
         count(*) FILTER (type = 'ForkEvent') AS fork_count
  FROM event_fact WHERE type = 'ForkEvent' OR (type = 'WatchEvent' AND action = 'started') GROUP BY 1, 2
)
SELECT daily.*, CAST(sum(past.star_count) AS BIGINT) AS star_total, CAST(sum(past.fork_count) AS BIGINT) AS fork_total,
       CAST(sum(past.star_count) FILTER (past.day > daily.day - 7) AS BIGINT) AS stars_7d,
       daily.star_count - coalesce(max(past.star_count) FILTER (past.day = daily.day - 1), 0) AS star_change
FROM daily JOIN daily AS past ON past.repo_id = daily.repo_id AND past.day <= daily.day
GROUP BY 1, 2, 3, 4
