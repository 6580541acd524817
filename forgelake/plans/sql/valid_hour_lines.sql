SELECT * FROM ({{decoded_lines}}) WHERE error IS NULL AND archive_hour IS NOT NULL
