SELECT s.page_id, s.table_idx, s.row_idx, s.player, s.club, c.n::BIGINT AS n
FROM squad_cells s
JOIN (SELECT page_id, table_idx, row_idx, count(*) AS n FROM squad_cells GROUP BY ALL HAVING count(*) > 1) c
  USING (page_id, table_idx, row_idx)
