SELECT page_id, table_idx, row_idx, birth_date, age FROM birth_parsed
