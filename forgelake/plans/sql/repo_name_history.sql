WITH named AS (
  SELECT repo_id, repo_name, created_at, lag(repo_name) OVER history AS previous, row_number() OVER history AS place,
         count(*) OVER (PARTITION BY repo_id) AS total
  FROM event_fact WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL
  WINDOW history AS (PARTITION BY repo_id ORDER BY created_at, id)
)
SELECT repo_id, row_number() OVER runs AS version, repo_name, created_at AS valid_from,
       lead(created_at) OVER runs AS valid_to, coalesce(lead(place) OVER runs, total + 1) - place AS event_count
FROM named WHERE previous IS DISTINCT FROM repo_name
WINDOW runs AS (PARTITION BY repo_id ORDER BY place)
