WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS url
    FROM pages
),
parsed AS (
    SELECT page_id, url.path,
           translate(url.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM parts
)
SELECT page_id, host, path, rule, verdict
FROM parsed p
LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, verdict
    FROM rules r
    WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    ORDER BY length(rule) DESC
    LIMIT 1
) ON true
