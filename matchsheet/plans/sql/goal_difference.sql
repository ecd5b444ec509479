, g AS (
    SELECT krf.*, regexp_replace(replace(translate(f_gd, '–—−', '---'), '+', ''),
                                 '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS gd_text
    FROM krf
)
SELECT page_id, table_idx, row_idx,
       CASE WHEN year IN (1958, 1962, 1966) THEN 0
            WHEN gd_text IS NULL OR gd_text = '' THEN 0
            WHEN regexp_matches(gd_text, '^[+-]?[0-9]+$') THEN TRY_CAST(gd_text AS INTEGER) END AS gd,
       regexp_replace(f_gr, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS gr
FROM g
