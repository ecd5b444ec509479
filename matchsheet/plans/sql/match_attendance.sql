SELECT page_id, card_idx,
       CASE WHEN walkover OR a IS NULL OR a = '' THEN 0 WHEN regexp_matches(a, '^[0-9]+$') THEN TRY_CAST(a AS INT) END AS attendance
FROM (
    SELECT page_id, card_idx, walkover,
           regexp_replace(regexp_replace(replace(attendance_text, 'Attendance:', ''), '\[[0-9]+\]', '', 'g'),
                          '[,\s\x{00A0}]', '', 'g') AS a
    FROM mc
)
