WITH first_stars AS (
  SELECT repo_id, min(created_at) AS created_at FROM event_fact
  WHERE type = 'WatchEvent' AND action = 'started' AND repo_id IS NOT NULL AND actor_id IS NOT NULL
  GROUP BY repo_id, actor_id
), counts AS (
  SELECT repo_id, count(*) FILTER ({{in_last_24_hours}}) AS recent_stars, count(*) - recent_stars AS earlier_stars
  FROM first_stars WHERE created_at >= TIMESTAMPTZ '2025-03-08 20:30:00+00' GROUP BY repo_id
)
SELECT repo_id, row_number() OVER (ORDER BY 7 * recent_stars - earlier_stars DESC, recent_stars DESC, repo_id) AS position,
       recent_stars, earlier_stars, recent_stars - earlier_stars / 7 AS gain
FROM counts WHERE 7 * recent_stars > earlier_stars QUALIFY position <= 100
