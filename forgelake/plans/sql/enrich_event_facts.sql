SELECT id, date_trunc('hour', event_fact.created_at) AS event_hour,
       nullif(regexp_extract(repo_name, '^([^/]+)/', 1), '') AS repo_owner, org_id IS NOT NULL AS is_org_repo, ingested_at
FROM event_fact LEFT JOIN event_raw USING (id)
