SELECT pe.edition_id, count(DISTINCT (c.page_id, c.table_idx))::BIGINT AS n_tables,
       count(*)::BIGINT AS n_rows, sum(c.n - 1)::BIGINT AS n_repeats
FROM (SELECT page_id, table_idx, row_idx, count(*) AS n FROM squad_cells GROUP BY ALL) c
JOIN pe ON pe.page_id = c.page_id AND pe.current AND pe.kind = 'squads'
GROUP BY pe.edition_id
