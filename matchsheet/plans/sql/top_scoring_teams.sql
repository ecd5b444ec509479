, sides AS (
    SELECT competition, home_t AS team, home_score AS gf FROM mw WHERE home_score IS NOT NULL AND away_score IS NOT NULL
    UNION ALL
    SELECT competition, away_t, away_score FROM mw
    WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_t <> away_t
), goals AS (
    SELECT competition, team, sum(gf)::BIGINT AS goals FROM sides GROUP BY competition, team
)
SELECT competition, rank::INT AS rank, team, goals FROM (
    SELECT *, row_number() OVER (PARTITION BY competition ORDER BY goals DESC, team COLLATE "C") AS rank FROM goals
) WHERE rank <= 10
