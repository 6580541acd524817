SELECT id, type, action, actor_id, actor_login, repo_id, repo_name, org_id, org_login, language, created_at
FROM event_fact QUALIFY row_number() OVER (ORDER BY (created_at, id) DESC) <= 200
