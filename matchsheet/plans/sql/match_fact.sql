SELECT (row_number() OVER (ORDER BY ml.year, ml.edition_id, ml.ordinal) - 1)::BIGINT AS match_id,
       ml.edition_id, tk.tournament_id, ml.stage, ml.group_label, ml.home_t AS home, ml.away_t AS away,
       h.team_id AS home_team_id, a.team_id AS away_team_id, ml.home_score, ml.away_score, ml.winner,
       CASE WHEN ml.winner = 'Draw' AND ml.home_score IS NOT NULL AND ml.away_score IS NOT NULL THEN 'Draw'
            ELSE w.team_id END AS winner_id,
       try_strptime(regexp_replace(regexp_replace(replace(regexp_replace(ml.date_text, '\([0-9]{4}-[0-9]{2}-[0-9]{2}\)', '', 'g'),
                    chr(160), ' '), '[\s\x{00A0}]+', ' ', 'g'), '^ | $', '', 'g'), '%d %B %Y')::DATE AS match_date
FROM ml
LEFT JOIN tournament_keys tk ON tk.edition_id = ml.edition_id
LEFT JOIN team_keys h ON h.team = ml.home_t
LEFT JOIN team_keys a ON a.team = ml.away_t
LEFT JOIN team_keys w ON w.team = ml.winner
