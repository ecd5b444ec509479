, int_field AS (
    SELECT edition_id, group_label, team,
           CASE WHEN regexp_matches(w_t, '^[+-]?[0-9]+$') THEN TRY_CAST(w_t AS INTEGER) END AS w,
           CASE WHEN regexp_matches(d_t, '^[+-]?[0-9]+$') THEN TRY_CAST(d_t AS INTEGER) END AS d,
           CASE WHEN regexp_matches(l_t, '^[+-]?[0-9]+$') THEN TRY_CAST(l_t AS INTEGER) END AS l,
           CASE WHEN regexp_matches(gf_t, '^[+-]?[0-9]+$') THEN TRY_CAST(gf_t AS INTEGER) END AS gf,
           CASE WHEN regexp_matches(ga_t, '^[+-]?[0-9]+$') THEN TRY_CAST(ga_t AS INTEGER) END AS ga
    FROM (
        SELECT edition_id, group_label, team,
               regexp_replace(cells[list_position(hdr, 'W')], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS w_t,
               regexp_replace(cells[list_position(hdr, 'D')], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS d_t,
               regexp_replace(cells[list_position(hdr, 'L')], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS l_t,
               regexp_replace(cells[list_position(hdr, 'GF')], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS gf_t,
               regexp_replace(cells[list_position(hdr, 'GA')], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS ga_t
        FROM std_labelled WHERE year NOT IN (1934, 1938) AND group_label IS NOT NULL
    )
), sides AS (
    SELECT edition_id, group_label, home_t AS team, home_score AS gf, away_score AS ga, winner FROM ml
    WHERE group_label IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL
    UNION ALL
    SELECT edition_id, group_label, away_t AS team, away_score AS gf, home_score AS ga, winner FROM ml
    WHERE group_label IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL AND home_t <> away_t
), tallies AS (
    SELECT edition_id, group_label, team,
           count(*) FILTER (WHERE winner = team)::BIGINT AS w_cards,
           count(*) FILTER (WHERE winner = 'Draw')::BIGINT AS d_cards,
           count(*) FILTER (WHERE NOT (winner = team) AND NOT (winner = 'Draw'))::BIGINT AS l_cards,
           sum(gf)::BIGINT AS gf_cards, sum(ga)::BIGINT AS ga_cards
    FROM sides GROUP BY edition_id, group_label, team
), joined AS (
    SELECT t.edition_id, t.group_label, t.team,
           t.w AS w_table, coalesce(c.w_cards, 0)::BIGINT AS w_cards,
           t.d AS d_table, coalesce(c.d_cards, 0)::BIGINT AS d_cards,
           t.l AS l_table, coalesce(c.l_cards, 0)::BIGINT AS l_cards,
           t.gf AS gf_table, coalesce(c.gf_cards, 0)::BIGINT AS gf_cards,
           t.ga AS ga_table, coalesce(c.ga_cards, 0)::BIGINT AS ga_cards
    FROM int_field t LEFT JOIN tallies c
      ON c.edition_id = t.edition_id AND c.group_label = t.group_label AND c.team = t.team
)
SELECT * FROM joined
WHERE w_table IS DISTINCT FROM w_cards OR d_table IS DISTINCT FROM d_cards OR l_table IS DISTINCT FROM l_cards
   OR gf_table IS DISTINCT FROM gf_cards OR ga_table IS DISTINCT FROM ga_cards
   OR w_table IS NULL OR d_table IS NULL OR l_table IS NULL OR gf_table IS NULL OR ga_table IS NULL
