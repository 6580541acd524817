SELECT filter_name, filter_value,
       row_number() OVER (PARTITION BY filter_name, filter_value ORDER BY created_at DESC, id DESC) AS position,
       id, created_at
FROM (SELECT id, created_at, language, type, CAST(repo_id AS VARCHAR) AS repo_id, CAST(actor_id AS VARCHAR) AS actor_id
      FROM event_fact)
UNPIVOT (filter_value FOR filter_name IN (language, type, repo_id, actor_id))
QUALIFY position <= 200
