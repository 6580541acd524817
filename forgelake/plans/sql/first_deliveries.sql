SELECT * FROM ({{valid_hour_lines}}) QUALIFY row_number() OVER (PARTITION BY id ORDER BY archive_hour, line_no) = 1
