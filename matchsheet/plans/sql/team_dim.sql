, names AS (
    SELECT DISTINCT team FROM std WHERE team IS NOT NULL
)
SELECT n.team, coalesce(tc.code, upper(substr(n.team, 1, 3))) AS team_id, length(n.team) < 2 AS junk
FROM names n LEFT JOIN team_codes tc ON tc.team = n.team
WHERE n.team <> 'Match Drawn'
UNION ALL
SELECT 'Match Drawn', 'Draw', false
