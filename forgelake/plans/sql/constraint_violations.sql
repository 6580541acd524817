WITH tables(table_name, type) AS (
  VALUES ('push_detail', 'PushEvent'), ('watch_detail', 'WatchEvent'), ('fork_detail', 'ForkEvent'),
         ('issues_detail', 'IssuesEvent'), ('pull_request_detail', 'PullRequestEvent'),
         ('ingest_log', NULL), ('event_raw', NULL), ('event_fact', NULL)
), checked(table_name, id, required) AS (
  SELECT 'ingest_log', epoch_us(archive_hour), archive_url || status || event_count || inserted_count
           || raw_inserted_count || started_at FROM ingest_log
  UNION ALL SELECT 'event_raw', id, raw_event || archive_hour || created_at || ingested_at FROM event_raw
  UNION ALL SELECT 'event_fact', id, '' || created_at FROM event_fact
  UNION ALL SELECT 'push_detail', event_id, '' || created_at || commit_count || parsed_at FROM push_detail
  UNION ALL SELECT 'watch_detail', event_id, '' || created_at || parsed_at FROM watch_detail
  UNION ALL SELECT 'fork_detail', event_id, '' || created_at || parsed_at FROM fork_detail
  UNION ALL SELECT 'issues_detail', event_id, '' || created_at || parsed_at FROM issues_detail
  UNION ALL SELECT 'pull_request_detail', event_id, '' || created_at || parsed_at FROM pull_request_detail
  UNION ALL SELECT table_name, id, '' FROM event_raw JOIN tables USING (type)
), counts AS (
  SELECT table_name, count(*) - count(DISTINCT id) AS duplicate_key,
         count(*) FILTER (id IS NULL OR required IS NULL) AS null_required,
         count(*) FILTER (id NOT IN (SELECT id FROM event_fact)) AS missing_fact
  FROM checked GROUP BY table_name
)
SELECT table_name, rule, coalesce(violations, 0) AS violation_count
FROM (FROM tables LEFT JOIN counts USING (table_name))
UNPIVOT INCLUDE NULLS (violations FOR rule IN (duplicate_key, null_required, missing_fact))
WHERE rule <> 'missing_fact' OR type IS NOT NULL
