, att AS (
    SELECT stage, CASE WHEN walkover OR a IS NULL OR a = '' THEN 0
                       WHEN regexp_matches(a, '^[0-9]+$') THEN TRY_CAST(a AS INT) END AS attendance
    FROM (SELECT stage, walkover,
                 regexp_replace(regexp_replace(replace(attendance_text, 'Attendance:', ''), '\[[0-9]+\]', '', 'g'),
                                '[,\s\x{00A0}]', '', 'g') AS a FROM ml)
)
SELECT stage, count(*)::BIGINT AS n_matches, count(*) FILTER (WHERE attendance > 0)::BIGINT AS n_reported,
       avg(attendance) FILTER (WHERE attendance > 0)::DOUBLE AS avg_attendance,
       max(attendance) FILTER (WHERE attendance > 0)::INT AS max_attendance
FROM att GROUP BY stage
