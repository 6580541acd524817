WITH found AS (
    SELECT doc_id,
           regexp_extract_all(coalesce(text, ''),
               '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2) AS assigned,
           regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]+') AS access_keys,
           regexp_extract_all(coalesce(text, ''), '[0-9a-f]+') AS hex_runs
    FROM documents
)
SELECT doc_id,
       len(list_filter(assigned, lambda value: length(value) >= 6)) AS n_assign,
       len(list_filter(access_keys, lambda value: length(value) >= 20)) AS n_access,
       len(list_filter(hex_runs, lambda value: length(value) >= 24)) AS n_hex
FROM found
