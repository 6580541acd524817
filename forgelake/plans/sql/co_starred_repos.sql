WITH stars AS (
  SELECT repo_id, actor_id, count(*) OVER (PARTITION BY repo_id) AS audience FROM watch_detail
  WHERE action = 'started' AND repo_id IS NOT NULL AND actor_id IS NOT NULL GROUP BY 1, 2
)
SELECT a.repo_id, row_number() OVER (PARTITION BY a.repo_id ORDER BY count(*) DESC, b.repo_id) AS position,
       b.repo_id AS other_repo_id, count(*) AS shared_count, count(*) / (a.audience + b.audience - count(*)) AS overlap
FROM stars a JOIN stars b ON a.actor_id = b.actor_id AND a.repo_id <> b.repo_id
GROUP BY a.repo_id, b.repo_id, a.audience, b.audience HAVING count(*) >= 2 QUALIFY position <= 10
