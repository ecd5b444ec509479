, names AS (
    SELECT DISTINCT nullif(regexp_replace(replace(regexp_replace(f_team, ' \((H|C)\)', '', 'g'), chr(160), ' '),
                                          '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS team
    FROM krf
)
SELECT n.team, coalesce(tc.code, upper(substr(n.team, 1, 3))) AS team_id
FROM names n LEFT JOIN team_codes tc ON tc.team = n.team
WHERE n.team IS NOT NULL AND length(n.team) < 2
