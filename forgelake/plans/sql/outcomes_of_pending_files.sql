WITH attempted AS ({{listed_hours}} EXCEPT {{loaded_hours}}),
{{load_of_attempted_hours}}
SELECT * FROM outcomes
UNION ALL
SELECT archive_hour, status, event_count, inserted_count, raw_inserted_count
FROM ({{conform_table}}) ANTI JOIN attempted USING (archive_hour)
