WITH counts AS (
  SELECT type, date_trunc('hour', created_at) AS counted_hour, count(*) AS events FROM event_fact GROUP BY ALL
), compared AS (
  SELECT types.type, event_hour, coalesce(max(events) FILTER (days_back = 0), 0) AS event_count,
         quantile_disc(coalesce(events, 0), 0.5) FILTER (days_back > 0) AS baseline
  FROM (SELECT DISTINCT type FROM event_fact WHERE type IS NOT NULL) AS types
  CROSS JOIN range(TIMESTAMPTZ '2025-03-10 00:00:00+00', TIMESTAMPTZ '2025-03-17 00:00:00+00', INTERVAL 1 HOUR) AS hours(event_hour)
  CROSS JOIN range(8) AS offsets(days_back)
  LEFT JOIN counts ON counts.type = types.type AND counted_hour = event_hour - to_hours(24 * days_back)
  GROUP BY 1, 2
)
SELECT *, CASE WHEN event_count > 2 * baseline + 5 THEN 'spike' WHEN baseline > 2 * event_count + 5 THEN 'drop' END AS anomaly
FROM compared
