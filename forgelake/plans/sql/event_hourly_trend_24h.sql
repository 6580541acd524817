SELECT date_trunc('hour', created_at) AS event_hour, {{reach_columns}} FROM event_fact WHERE {{in_last_24_hours}} GROUP BY ALL
