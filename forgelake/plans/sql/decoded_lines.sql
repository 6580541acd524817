WITH parsed AS (
  SELECT *, CASE WHEN json_valid(line) THEN line END AS doc FROM ({{scrub_nul}})
), fields AS (
  SELECT file_name, line_no, line, doc, {{hour_of_file}} AS archive_hour,
         CASE WHEN regexp_full_match(CAST(doc -> '$.id' AS VARCHAR), '-?\d+|"\d+"')
              THEN TRY_CAST(doc ->> '$.id' AS BIGINT) END AS id,
         TRY_CAST(doc ->> '$.actor.id' AS BIGINT) AS actor_id, doc ->> '$.actor.login' AS actor_login,
         TRY_CAST(doc ->> '$.repo.id' AS BIGINT) AS repo_id, doc ->> '$.repo.name' AS repo_name,
         TRY_CAST(doc ->> '$.org.id' AS BIGINT) AS org_id, doc ->> '$.org.login' AS org_login,
         doc ->> '$.type' AS type,
         CASE WHEN regexp_matches(doc ->> '$.created_at', '^\d{4}-\d\d-\d\dT\d\d:\d\d')
              THEN TRY_CAST(doc ->> '$.created_at' AS TIMESTAMPTZ) END AS created_at,
         doc ->> '$.payload.action' AS action,
         nullif(doc ->> '$.payload.commits[0].sha', '') AS commit_id,
         TRY_CAST(doc ->> '$.payload.member.id' AS BIGINT) AS member_id,
         doc ->> '$.payload.repository.language' AS language,
         CAST(json_extract(doc, ['$.actor', '$.repo', '$.org', '$.payload', '$.payload.member', '$.payload.repository'])
              AS VARCHAR[]) AS parents,
         CAST(json_extract(doc, ['$.actor.id', '$.repo.id', '$.org.id', '$.payload.member.id']) AS VARCHAR[]) AS ids
  FROM parsed
)
SELECT * EXCLUDE (doc, parents, ids),
       CASE WHEN regexp_full_match(line, '[[:space:]]*') THEN 'blank'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'json'
            WHEN id IS NULL THEN 'id'
            WHEN created_at IS NULL THEN 'created_at'
            WHEN len([p FOR p IN parents IF p NOT LIKE '{%' AND p NOT IN ('null', 'false', '0', '""', '[]')]) > 0
              THEN 'shape'
            WHEN len([i FOR i IN ids IF NOT regexp_full_match(i, 'null|-?\d+|"\d+"')]) > 0 THEN 'entity_id'
       END AS error
FROM fields
