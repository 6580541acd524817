SELECT lower(trim(name ->> '$', ' ')) AS label, count(DISTINCT issue_id) AS issue_count,
       count(DISTINCT issue_id) FILTER (issue_state = 'open') AS open_count, count(DISTINCT repo_id) AS repo_count
FROM (SELECT *, unnest(json_extract(if(json_valid(labels), labels, NULL), '$[*].name')) AS name FROM ({{latest_issue_rows}}))
WHERE json_type(name) = 'VARCHAR' AND label <> '' GROUP BY 1
