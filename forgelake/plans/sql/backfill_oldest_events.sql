SELECT event_id, type, created_at,
       CASE WHEN is_refused THEN 'refused' WHEN is_stored THEN 'updated' ELSE 'inserted' END AS outcome
FROM ({{replayed_events}}) LEFT JOIN (SELECT *, true AS is_stored FROM ({{stored_detail_ids}})) USING (type, event_id)
WHERE type IN ('PushEvent', 'PullRequestEvent')
ORDER BY created_at, event_id LIMIT 100
