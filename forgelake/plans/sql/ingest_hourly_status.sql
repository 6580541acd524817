SELECT * EXCLUDE (error_message), (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds, error_message
FROM ({{conform_table}})
