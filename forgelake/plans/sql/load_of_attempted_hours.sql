-- Continues a WITH clause that has defined attempted(archive_hour).
listed AS (SELECT {{hour_of_file}} AS archive_hour, is_complete FROM archive_files),
lines AS (
  SELECT *, min(line_no) FILTER (error <> 'blank') OVER (PARTITION BY archive_hour) AS first_invalid
  FROM ({{decoded_lines}})
  WHERE archive_hour IN (FROM attempted) AND archive_hour IN (SELECT archive_hour FROM listed WHERE is_complete)
),
winners AS (
  SELECT *, id NOT IN (SELECT id FROM event_fact) AS added_fact, id NOT IN (SELECT id FROM event_raw) AS added_raw
  FROM lines
  WHERE error IS NULL AND first_invalid IS NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY archive_hour, line_no) = 1
),
outcomes AS (
  SELECT archive_hour,
         CASE WHEN is_complete AND first_invalid IS NULL THEN 'success' ELSE 'failed' END AS status,
         coalesce(events, 0) AS event_count, coalesce(facts, 0) AS inserted_count, coalesce(raw, 0) AS raw_inserted_count
  FROM attempted
  LEFT JOIN listed USING (archive_hour)
  LEFT JOIN (SELECT archive_hour, first_invalid,
                    count(*) FILTER (error IS NULL AND coalesce(line_no < first_invalid, true)) AS events
             FROM lines GROUP BY ALL) USING (archive_hour)
  LEFT JOIN (SELECT archive_hour, count(*) FILTER (added_fact) AS facts, count(*) FILTER (added_raw) AS raw
             FROM winners GROUP BY ALL) USING (archive_hour)
)
