SELECT field_name, total_count - present AS null_count, total_count,
       coalesce(((null_count * 20000 + total_count) // nullif(2 * total_count, 0)) / 1e4, 0) AS null_rate
FROM (SELECT count(*) AS total_count, count(COLUMNS(* EXCLUDE (id, type, created_at))) FROM event_fact)
UNPIVOT (present FOR field_name IN (COLUMNS(* EXCLUDE (total_count))))
