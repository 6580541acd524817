WITH members AS (
  SELECT repo_id, actor_id, count(*) OVER (PARTITION BY repo_id) AS audience FROM ({{human_facts}})
  GROUP BY 1, 2 QUALIFY audience >= 5
)
SELECT a.repo_id, b.repo_id AS other_repo_id, count(*) / (a.audience + b.audience - count(*)) AS similarity
FROM members a JOIN members b ON a.actor_id = b.actor_id AND a.repo_id < b.repo_id
GROUP BY a.repo_id, b.repo_id, a.audience, b.audience HAVING 10 * count(*) >= 3 * (a.audience + b.audience - count(*))
