WITH RECURSIVE forks AS (
  SELECT forkee_id, arg_min(repo_id, (created_at, event_id)) AS parent_id FROM fork_detail
  WHERE repo_id <> forkee_id GROUP BY 1
), descent(forkee_id, root_id, depth) AS (
  SELECT forkee_id, parent_id, 1 FROM forks WHERE parent_id NOT IN (SELECT forkee_id FROM forks)
  UNION ALL
  SELECT forks.forkee_id, root_id, depth + 1 FROM descent JOIN forks ON parent_id = descent.forkee_id
)
SELECT * FROM forks
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS family_size FROM descent) USING (forkee_id)
