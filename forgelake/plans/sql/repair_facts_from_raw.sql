WITH archive_lines AS (
  SELECT '' AS file_name, id AS line_no, raw_event AS line FROM event_raw
), derived AS (
  SELECT {{fact_columns}} FROM ({{decoded_lines}}) WHERE error IS NULL AND id = line_no
), versions AS (
  SELECT 1 AS version, {{fact_columns}} FROM event_fact UNION ALL SELECT 2, * FROM derived
), repaired AS (
  SELECT id, any_value(COLUMNS(* EXCLUDE (version, id)) ORDER BY version) FROM versions GROUP BY id
)
SELECT id,
       CASE WHEN id NOT IN (SELECT id FROM derived) THEN 'refused'
            WHEN id NOT IN (SELECT id FROM event_fact) THEN 'inserted'
            WHEN id IN (SELECT id FROM (FROM repaired EXCEPT FROM event_fact)) THEN 'filled'
            ELSE 'unchanged' END AS outcome,
       repaired.* EXCLUDE (id)
FROM (SELECT id FROM event_raw) LEFT JOIN repaired USING (id)
