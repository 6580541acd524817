SELECT date_trunc('hour', created_at) AS event_hour, count(*) AS event_count, count(DISTINCT id) AS distinct_event_count,
       count(DISTINCT actor_id) AS developer_count, count(DISTINCT repo_id) AS repo_count,
       event_count - count(actor_id) AS missing_actor_id_count, event_count - count(repo_id) AS missing_repo_id_count,
       event_count - count(type) AS missing_type_count
FROM event_fact GROUP BY 1
