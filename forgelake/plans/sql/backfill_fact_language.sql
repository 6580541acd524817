WITH raw AS (
  SELECT id, coalesce(
           if(json_type(doc, '$.payload.pull_request.base.repo.language') = 'VARCHAR',
              doc ->> '$.payload.pull_request.base.repo.language', NULL),
           if(json_type(doc, '$.payload.forkee.language') = 'VARCHAR', doc ->> '$.payload.forkee.language', NULL)
         ) AS replayed
  FROM (SELECT id, CASE WHEN json_valid(raw_event) THEN raw_event END AS doc FROM event_raw)
), facts AS (
  SELECT id, language AS own,
         if(repo_id IS NULL, NULL, lag(language IGNORE NULLS) OVER (PARTITION BY repo_id ORDER BY created_at, id)) AS carried
  FROM event_fact
)
SELECT id, coalesce(own, replayed, carried) AS language,
       CASE WHEN own IS NOT NULL THEN 'stored' WHEN replayed IS NOT NULL THEN 'raw' WHEN carried IS NOT NULL THEN 'repo'
       END AS language_source
FROM facts LEFT JOIN raw USING (id)
