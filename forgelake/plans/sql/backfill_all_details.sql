WITH events AS (
  SELECT type, is_refused, is_stored
  FROM ({{replayed_events}}) FULL JOIN (SELECT *, true AS is_stored FROM ({{stored_detail_ids}})) USING (type, event_id)
)
SELECT type, count(*) FILTER (NOT is_refused) AS upserted,
       count(*) FILTER (NOT is_refused AND is_stored IS NULL) AS inserted,
       count(*) FILTER (is_refused) AS refused, count(*) FILTER (is_stored OR NOT is_refused) AS stored_count
FROM unnest(['PushEvent', 'WatchEvent', 'ForkEvent', 'IssuesEvent', 'PullRequestEvent']) AS types(type)
LEFT JOIN events USING (type)
GROUP BY type
