SELECT * FROM event_fact
WHERE actor_id IS NOT NULL AND repo_id IS NOT NULL
  AND actor_id NOT IN (SELECT actor_id FROM event_fact WHERE ends_with(actor_login, '[bot]') AND actor_id IS NOT NULL)
