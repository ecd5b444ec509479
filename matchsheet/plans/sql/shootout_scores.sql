SELECT page_id, card_idx, home_pks IS NOT NULL AS penalties, home_pks, away_pks FROM mcs
