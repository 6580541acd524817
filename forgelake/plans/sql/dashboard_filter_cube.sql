SELECT day, type, language, grouping(day) = 1 AS all_days, grouping(type) = 1 AS all_types,
       grouping(language) = 1 AS all_languages, count(*) AS event_count, count(DISTINCT actor_id) AS developer_count,
       count(DISTINCT repo_id) AS repo_count
FROM (SELECT *, {{dashboard_day}} AS day FROM event_fact)
GROUP BY CUBE (day, type, language) HAVING count(*) > 0
