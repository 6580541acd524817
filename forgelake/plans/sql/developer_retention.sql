WITH days AS (SELECT DISTINCT actor_id, {{dashboard_day}} AS day FROM event_fact WHERE actor_id IS NOT NULL),
cohorts AS (
  SELECT actor_id, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_size FROM days GROUP BY 1
)
SELECT cohort_day, day - cohort_day AS day_offset, cohort_size, count(*) AS active_count,
       count(*) / cohort_size AS retention_rate
FROM days JOIN cohorts USING (actor_id) GROUP BY 1, 2, 3
