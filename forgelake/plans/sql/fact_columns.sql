id, actor_id, actor_login, repo_id, repo_name, org_id, org_login, type, created_at, action, commit_id, member_id, language
