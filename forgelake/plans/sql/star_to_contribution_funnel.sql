SELECT w.repo_id, count(DISTINCT w.actor_id) AS starred_count, count(DISTINCT f.actor_id) AS forked_count,
       count(DISTINCT p.actor_id) AS contributed_count
FROM watch_detail w
LEFT JOIN fork_detail f ON f.repo_id = w.repo_id AND f.actor_id = w.actor_id AND f.created_at >= w.created_at
LEFT JOIN (FROM pull_request_detail WHERE action = 'opened') p
  ON p.repo_id = f.repo_id AND p.actor_id = f.actor_id AND p.created_at >= f.created_at
WHERE w.action = 'started' AND w.repo_id IS NOT NULL AND w.actor_id IS NOT NULL
GROUP BY 1
