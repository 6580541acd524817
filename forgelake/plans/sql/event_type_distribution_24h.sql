SELECT type, {{reach_columns}} FROM event_fact WHERE {{in_last_24_hours}} GROUP BY ALL
