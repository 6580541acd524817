SELECT date_trunc('hour', created_at) AS event_hour, type, count(*) AS event_count,
       count(DISTINCT actor_id) AS developer_count, count(DISTINCT repo_id) AS repo_count, count(is_new) AS added_count
FROM (FROM event_fact UNION ALL BY NAME SELECT *, true AS is_new FROM ({{insert_new_facts}}))
GROUP BY ALL
