CASE WHEN regexp_full_match(file_name, '\d{4}-\d\d-\d\d-(1?\d|2[0-3])\.json\.gz')
     THEN timezone('UTC', try_strptime(file_name, '%Y-%m-%d-%H.json.gz')) END
