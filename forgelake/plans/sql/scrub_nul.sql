SELECT file_name, line_no, regexp_replace(line, '(\\\\)|\\u0000', '\1', 'g') AS line FROM archive_lines
