, sides AS (
    SELECT edition_id, home_t AS team, home_score AS gf, away_score AS ga, winner FROM mw
    WHERE home_score IS NOT NULL AND away_score IS NOT NULL
    UNION ALL
    SELECT edition_id, away_t, away_score, home_score, winner FROM mw
    WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_t <> away_t
)
SELECT edition_id, team, count(*)::BIGINT AS played,
       count(*) FILTER (WHERE winner = team)::BIGINT AS won,
       count(*) FILTER (WHERE winner = 'Draw')::BIGINT AS drawn,
       count(*) FILTER (WHERE winner <> team AND winner <> 'Draw')::BIGINT AS lost,
       sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against
FROM sides GROUP BY edition_id, team
