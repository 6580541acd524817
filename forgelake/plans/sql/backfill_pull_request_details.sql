WITH accepted AS (SELECT * FROM ({{pull_request_details}}) WHERE event_id IN (SELECT id FROM event_fact))
SELECT * FROM accepted
UNION ALL
SELECT * FROM pull_request_detail ANTI JOIN accepted USING (event_id)
