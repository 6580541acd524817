WITH accepted AS (SELECT * FROM ({{issue_details}}) WHERE event_id IN (SELECT id FROM event_fact))
SELECT * FROM accepted
UNION ALL
SELECT * FROM issues_detail ANTI JOIN accepted USING (event_id)
