SELECT edition_id, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE birth_missing)::BIGINT AS raw_missing,
       count(*) FILTER (WHERE birth_date IS NULL)::BIGINT AS parsed_missing,
       CASE WHEN count(*) FILTER (WHERE birth_missing) = count(*) FILTER (WHERE birth_date IS NULL)
            THEN 'approved' ELSE 'warning' END AS status
FROM birth_parsed GROUP BY edition_id
