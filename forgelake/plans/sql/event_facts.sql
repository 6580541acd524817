SELECT {{fact_columns}} FROM ({{valid_hour_lines}})
