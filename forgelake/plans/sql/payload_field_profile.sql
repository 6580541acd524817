WITH payloads AS (
  SELECT id, type, archive_hour, if(json_valid(raw_event), raw_event, NULL) -> '$.payload' AS value FROM event_raw
), fields AS (
  SELECT id, type, archive_hour, unnest(map_entries(CAST(value AS MAP(VARCHAR, JSON))), recursive := true)
  FROM payloads WHERE json_type(value) = 'OBJECT'
), subfields AS (
  SELECT id, type, archive_hour, key AS parent, unnest(map_entries(CAST(value AS MAP(VARCHAR, JSON))), recursive := true)
  FROM fields WHERE json_type(value) = 'OBJECT'
)
SELECT type, concat_ws('.', parent, key) AS field_path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE coalesce(lower(json_type(value)), 'null') END AS json_kind,
       count(DISTINCT id) AS event_count, min(archive_hour) AS first_hour, max(archive_hour) AS last_hour
FROM (FROM fields UNION ALL BY NAME FROM subfields)
GROUP BY ALL
