SELECT page_id, table_idx, row_idx,
       CASE WHEN c IS NULL OR c = '' THEN 0 WHEN regexp_matches(c, '^[0-9]+$') THEN TRY_CAST(c AS INT) END AS caps
FROM (
    SELECT page_id, table_idx, row_idx,
           regexp_replace(regexp_replace(regexp_replace(caps, '\[[^\]]\]', '', 'g'),
                                         '[-?*\s\x{00A0}]', '', 'g'), '\.0+$', '') AS c
    FROM sq
)
