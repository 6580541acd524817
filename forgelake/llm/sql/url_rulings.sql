WITH rules (domain, prefix, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
),
addresses AS (
    SELECT row_number() OVER () AS page, page_id,
           CASE WHEN contains(url, '://') THEN split_part(split_part(url[strpos(url, '://') + 3:], '#', 1), '?', 1)
                ELSE '' END AS address
    FROM pages
),
places AS (
    SELECT page, page_id,
           translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           address[length(host) + 1:] AS path
    FROM addresses
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM places
LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(domain || prefix) DESC) = 1
