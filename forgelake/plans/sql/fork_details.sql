SELECT event_id, repo_id, repo_name, actor_id, actor_login, created_at, integer_at['payload.forkee.id'] AS forkee_id,
       doc ->> '$.payload.forkee.full_name' AS forkee_full_name,
       doc ->> '$.payload.forkee.owner.login' AS forkee_owner_login,
       doc ->> '$.payload.forkee.html_url' AS forkee_html_url, parsed_at
FROM ({{replayed_events}}) WHERE type = 'ForkEvent'
