WITH labelled AS (
  SELECT {{dashboard_day}} AS day, coalesce(language, latest) AS language, actor_id, repo_id
  FROM event_fact
  LEFT JOIN (SELECT repo_id, arg_max(language, (created_at, id)) AS latest FROM event_fact GROUP BY 1) USING (repo_id)
)
SELECT day, language, count(*) AS event_count, count(DISTINCT actor_id) AS developer_count,
       count(DISTINCT repo_id) AS repo_count, count(*) / sum(count(*)) OVER (PARTITION BY day) AS event_share,
       rank() OVER (PARTITION BY day ORDER BY count(*) DESC) AS day_rank
FROM labelled WHERE language IS NOT NULL GROUP BY 1, 2
