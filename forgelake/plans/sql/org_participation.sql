SELECT org_id, arg_max(org_login, (created_at, id)) AS org_login, count(*) AS event_count,
       count(DISTINCT repo_id) AS repo_count, count(DISTINCT actor_id) AS developer_count,
       count(DISTINCT actor_id) FILTER (type IN ('PushEvent', 'PullRequestEvent')) AS contributor_count,
       count(DISTINCT actor_id) FILTER (own_repos > 1) AS multi_repo_developer_count,
       count(DISTINCT member_id) FILTER (type = 'MemberEvent' AND action = 'added') AS added_member_count,
       arg_min(repo_id, (-repo_events, repo_id)) AS top_repo_id
FROM (SELECT *, count(DISTINCT repo_id) OVER (PARTITION BY org_id, actor_id) AS own_repos,
             count(*) OVER (PARTITION BY org_id, repo_id) AS repo_events
      FROM event_fact WHERE org_id IS NOT NULL)
GROUP BY org_id
