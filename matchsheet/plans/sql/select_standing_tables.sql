SELECT page_id, table_idx, n_rows FROM kept
