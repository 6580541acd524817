WITH totals AS (
  SELECT actor_id, arg_max(actor_login, (created_at, id)) AS actor_login, count(*) AS event_count,
         count(DISTINCT repo_id) AS repo_count, min(created_at) AS first_event_at, max(created_at) AS latest_event_at
  FROM event_fact GROUP BY actor_id
), favourites AS (
  SELECT actor_id, type AS top_type, count(*) AS top_count FROM event_fact WHERE type IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY top_count DESC, top_type) = 1
), days AS (
  SELECT DISTINCT actor_id, {{dashboard_day}} AS day FROM event_fact
), runs AS (
  SELECT actor_id, day - max(day) FILTER (previous IS DISTINCT FROM day - 1) OVER (PARTITION BY actor_id ORDER BY day) + 1 AS run
  FROM (SELECT *, lag(day) OVER (PARTITION BY actor_id ORDER BY day) AS previous FROM days)
)
SELECT actor_id, actor_login, event_count, repo_count, top_type, top_count / event_count AS top_type_share,
       active_day_count, longest_streak, first_event_at, latest_event_at
FROM totals
JOIN (SELECT actor_id, count(*) AS active_day_count, max(run) AS longest_streak FROM runs GROUP BY 1) USING (actor_id)
LEFT JOIN favourites USING (actor_id)
