SELECT event_id, repo_id, ref, created_at, before, lag(event_id) OVER branch AS previous_event_id,
       lag(head) OVER branch AS previous_head
FROM push_detail WHERE repo_id IS NOT NULL AND ref IS NOT NULL
WINDOW branch AS (PARTITION BY repo_id, ref ORDER BY created_at, event_id)
QUALIFY before <> previous_head
