SELECT krs.page_id, krs.table_idx, krs.row_idx, krs.result, rp.category
FROM krs LEFT JOIN result_phrases rp ON rp.phrase = krs.result
