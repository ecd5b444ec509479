, chosen AS (
    SELECT url, max(fetched_at) AS f FROM page_store WHERE status = 200 AND html IS NOT NULL GROUP BY url
), attempts AS (
    SELECT url, count(*) AS n, arg_max(status, (fetched_at, page_id)) AS last_status FROM page_store GROUP BY url
)
SELECT ep.edition_id, ep.kind, ep.url, coalesce(a.n, 0)::BIGINT AS n_attempts, a.last_status
FROM ep LEFT JOIN chosen c USING (url) LEFT JOIN attempts a USING (url)
WHERE c.url IS NULL
