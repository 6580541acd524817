SELECT language, row_number() OVER (PARTITION BY language ORDER BY stargazer_count DESC, event_count DESC, repo_id) AS position,
       repo_id, stargazer_count, event_count
FROM (SELECT repo_id, arg_max(language, (created_at, id)) AS language, count(*) AS event_count,
             count(DISTINCT actor_id) FILTER (type = 'WatchEvent' AND action = 'started') AS stargazer_count
      FROM event_fact WHERE repo_id IS NOT NULL GROUP BY repo_id)
WHERE language IS NOT NULL QUALIFY position <= 100
