SELECT page_id, table_idx, row_idx,
       CASE WHEN (s IS NULL OR s = '') AND year <= 1950 THEN '-' WHEN s = '' THEN NULL ELSE s END AS shirt_no,
       CASE WHEN regexp_matches(g, '^[0-9]+$') THEN TRY_CAST(g AS INT) END AS goals
FROM (
    SELECT page_id, table_idx, row_idx, year,
           regexp_replace(shirt_no, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS s,
           regexp_replace(goals, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS g
    FROM sq
)
