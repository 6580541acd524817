SELECT CASE WHEN size IS NULL THEN 'unknown' WHEN size < 10 THEN 'tiny' WHEN size < 100 THEN 'small'
            WHEN size < 1000 THEN 'medium' ELSE 'large' END AS size_class,
       count(*) AS pull_request_count, count(*) FILTER (merged) AS merged_count, CAST(sum(size) AS BIGINT) AS changed_lines,
       avg(changed_files) AS mean_changed_files, avg(review_comments_count) AS mean_review_comments
FROM (SELECT *, CAST(additions AS BIGINT) + deletions AS size FROM pull_request_detail WHERE pull_request_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY pull_request_id ORDER BY created_at DESC, event_id DESC) = 1)
GROUP BY 1
