, p AS (
    SELECT krs.*, regexp_replace(replace(f_pts, '[a]', ''), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS pts_text
    FROM krs
)
SELECT page_id, table_idx, row_idx,
       CASE WHEN regexp_matches(pts_text, '^[+-]?[0-9]+$') THEN TRY_CAST(pts_text AS INTEGER) END AS pts,
       result
FROM p
