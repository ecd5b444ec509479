, per_comp AS (
    SELECT competition, count(*) AS n_matches, sum(home_score + away_score) AS n_goals FROM mcs GROUP BY competition
), teams AS (
    SELECT competition, count(DISTINCT t) AS n_teams
    FROM (SELECT competition, home_t AS t FROM mcs UNION ALL SELECT competition, away_t FROM mcs) GROUP BY competition
)
SELECT e.competition, count(*)::BIGINT AS n_editions, coalesce(any_value(p.n_matches), 0)::BIGINT AS n_matches,
       coalesce(any_value(p.n_goals), 0)::BIGINT AS n_goals, coalesce(any_value(t.n_teams), 0)::BIGINT AS n_teams
FROM editions e LEFT JOIN per_comp p USING (competition) LEFT JOIN teams t USING (competition)
GROUP BY e.competition
