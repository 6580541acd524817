SELECT * FROM issues_detail WHERE issue_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY created_at DESC, event_id DESC) = 1
