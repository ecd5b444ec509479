, positioned AS (
    SELECT page_id, table_idx, row_idx, format, year,
           row_number() OVER (PARTITION BY page_id ORDER BY table_idx, row_idx) - 1 AS position
    FROM kr
), labelled AS (
    SELECT positioned.*,
           CASE WHEN year NOT IN (1934, 1938) THEN
               (SELECT r.label FROM stage_runs r WHERE r.kind = 'standing_group' AND r.format = positioned.format
                    AND positioned.position >= r.lo AND (r.hi IS NULL OR positioned.position < r.hi)) END AS group_label
    FROM positioned
)
SELECT page_id, table_idx, row_idx,
       CASE WHEN year NOT IN (1950, 1974, 1978, 1982) THEN '1'
            WHEN coalesce(regexp_matches(group_label, '[1-6]'), false) THEN '1'
            WHEN coalesce(regexp_matches(group_label, '\p{L}'), false) THEN '2'
            ELSE '0' END AS gs_round
FROM labelled
