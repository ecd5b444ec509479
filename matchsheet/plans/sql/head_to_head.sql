, pairs AS (
    SELECT least(home_t, away_t) AS team_a, greatest(home_t, away_t) AS team_b, winner,
           CASE WHEN home_t = least(home_t, away_t) THEN home_score ELSE away_score END AS ag,
           CASE WHEN home_t = least(home_t, away_t) THEN away_score ELSE home_score END AS bg
    FROM mw WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_t <> away_t
)
SELECT team_a, team_b, count(*)::BIGINT AS matches,
       count(*) FILTER (WHERE winner = team_a)::BIGINT AS a_wins,
       count(*) FILTER (WHERE winner = team_b)::BIGINT AS b_wins,
       count(*) FILTER (WHERE winner = 'Draw')::BIGINT AS draws,
       sum(ag)::BIGINT AS a_goals, sum(bg)::BIGINT AS b_goals
FROM pairs GROUP BY team_a, team_b
