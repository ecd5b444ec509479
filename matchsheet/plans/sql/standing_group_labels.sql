, positioned AS (
    SELECT page_id, table_idx, row_idx, format,
           row_number() OVER (PARTITION BY page_id ORDER BY table_idx, row_idx) - 1 AS position
    FROM kr WHERE year NOT IN (1934, 1938)
)
SELECT page_id, table_idx, row_idx,
       (SELECT r.label FROM stage_runs r WHERE r.kind = 'standing_group' AND r.format = positioned.format
            AND positioned.position >= r.lo AND (r.hi IS NULL OR positioned.position < r.hi)) AS group_label
FROM positioned
