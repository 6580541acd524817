WITH replayed AS (
  SELECT event_id AS id, is_refused, is_stored
  FROM ({{replayed_events}}) LEFT JOIN (SELECT *, true AS is_stored FROM ({{stored_detail_ids}})) USING (type, event_id)
  WHERE type IN ('PushEvent', 'PullRequestEvent')
)
SELECT type, archive_hour, count(*) AS raw_count, CAST(sum(length(raw_event)) AS BIGINT) AS json_length,
       count(*) FILTER (NOT is_refused AND is_stored IS NULL) AS inserted,
       count(*) FILTER (NOT is_refused AND is_stored) AS updated, count(*) FILTER (is_refused) AS refused
FROM event_raw LEFT JOIN replayed USING (id)
GROUP BY type, archive_hour
