SELECT 'push_detail' AS table_name, * FROM ({{backfill_push_details}})
UNION ALL BY NAME SELECT 'watch_detail' AS table_name, * FROM ({{backfill_watch_details}})
UNION ALL BY NAME SELECT 'fork_detail' AS table_name, * FROM ({{backfill_fork_details}})
UNION ALL BY NAME SELECT 'issues_detail' AS table_name, * FROM ({{backfill_issue_details}})
UNION ALL BY NAME SELECT 'pull_request_detail' AS table_name, * FROM ({{backfill_pull_request_details}})
