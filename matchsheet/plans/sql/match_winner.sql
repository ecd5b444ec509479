SELECT page_id, card_idx, home_t AS home, away_t AS away, winner, walkover FROM mw
