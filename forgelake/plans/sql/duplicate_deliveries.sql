SELECT id, count(file_name) AS line_count, count(DISTINCT file_name) AS file_count,
       bool_or(file_name IS NULL) AS already_stored,
       count(DISTINCT (type, created_at, actor_id, actor_login, repo_id, repo_name)) > 1 AS conflicting
FROM (FROM event_fact UNION ALL BY NAME SELECT * FROM ({{decoded_lines}}) WHERE error IS NULL)
GROUP BY id HAVING count(*) > 1
