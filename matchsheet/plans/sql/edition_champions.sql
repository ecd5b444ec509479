, finals AS (
    SELECT edition_id, arg_max(winner, ordinal) AS w, arg_max(home_t, ordinal) AS h, arg_max(away_t, ordinal) AS a,
           bool_or(true) AS has_final
    FROM ml WHERE stage = 'Final' GROUP BY edition_id
)
SELECT e.edition_id, e.competition, e.year,
       CASE WHEN f.w IS NOT NULL AND f.w <> 'Draw' THEN f.w END AS champion,
       CASE WHEN f.w IS NOT NULL AND f.w <> 'Draw' THEN CASE WHEN f.w = f.h THEN f.a ELSE f.h END END AS runner_up
FROM editions e LEFT JOIN finals f USING (edition_id)
