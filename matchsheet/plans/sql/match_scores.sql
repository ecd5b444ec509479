SELECT page_id, card_idx, home_score, away_score,
       coalesce(lower(score) LIKE '%a.e.t.%', false) AS extra_time,
       coalesce(lower(score) LIKE '%g.g.%', false) AS golden_goal
FROM mcs
