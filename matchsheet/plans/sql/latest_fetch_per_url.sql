SELECT url, page_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, status, html
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY url
        ORDER BY (status = 200 AND html IS NOT NULL) DESC, fetched_at DESC, page_id DESC) AS rn
    FROM page_store
) WHERE rn = 1
