SELECT * EXCLUDE (status) FROM ({{conform_table}}) WHERE status = 'failed'
