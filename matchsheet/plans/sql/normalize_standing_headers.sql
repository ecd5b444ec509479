SELECT DISTINCT page_id, table_idx, hdr AS headers FROM kr
