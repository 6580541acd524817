WITH pairs AS (
  SELECT date_trunc('hour', coalesce(f.created_at, r.created_at)) AS event_hour, f.id AS fact_id, r.id AS raw_id,
         f.type IS NOT DISTINCT FROM r.type AND f.created_at = r.created_at
           AND f.action IS NOT DISTINCT FROM (if(json_valid(raw_event), raw_event, NULL) ->> '$.payload.action') AS agree
  FROM event_fact f FULL JOIN event_raw r ON f.id = r.id
)
SELECT event_hour, count(*) FILTER (raw_id IS NULL) AS fact_only_count, count(*) FILTER (fact_id IS NULL) AS raw_only_count,
       count(*) FILTER (fact_id = raw_id AND NOT agree) AS mismatched_count,
       count(*) FILTER (fact_id = raw_id AND agree) AS matched_count
FROM pairs GROUP BY event_hour
