SELECT file_name, line_no, if(error IS NULL, id, NULL) AS id, if(error IS NULL, type, NULL) AS type,
       if(error IS NULL, created_at, NULL) AS created_at, error
FROM ({{decoded_lines}})
WHERE error IS DISTINCT FROM 'blank'
