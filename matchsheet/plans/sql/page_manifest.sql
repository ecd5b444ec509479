, chosen AS (
    SELECT url, page_id, fetched_at, html,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM page_store WHERE status = 200 AND html IS NOT NULL
)
SELECT ep.edition_id, ep.kind, ep.url, ep.year, ep.label, c.page_id,
       c.fetched_at AT TIME ZONE 'UTC' AS fetched_at, c.html, c.page_id IS NOT NULL AS found
FROM ep LEFT JOIN chosen c ON c.url = ep.url AND c.rn = 1
