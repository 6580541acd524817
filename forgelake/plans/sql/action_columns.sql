count(if(action = 'opened', 1, NULL)) AS opened_count, count(if(action = 'closed', 1, NULL)) AS closed_count
