SELECT url, count(*)::BIGINT AS n_fetches, count(DISTINCT html)::BIGINT AS n_versions,
       count(DISTINCT html) > 1 AS changed,
       min(fetched_at) AT TIME ZONE 'UTC' AS first_fetch, max(fetched_at) AT TIME ZONE 'UTC' AS last_fetch
FROM page_store WHERE status = 200 AND html IS NOT NULL
GROUP BY url HAVING count(*) >= 2
