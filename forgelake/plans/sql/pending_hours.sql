SELECT * FROM (SELECT {{hour_of_file}} AS archive_hour, file_name, line_no FROM archive_lines)
WHERE archive_hour IS NOT NULL AND archive_hour NOT IN ({{loaded_hours}})
