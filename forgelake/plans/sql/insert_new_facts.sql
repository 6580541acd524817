SELECT {{fact_columns}} FROM ({{first_deliveries}}) ANTI JOIN event_fact USING (id)
