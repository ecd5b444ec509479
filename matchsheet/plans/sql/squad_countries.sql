SELECT edition_id, page_id, table_idx,
       nullif(regexp_replace(replace(min(heading), '[edit]', ''), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS country,
       count(*)::BIGINT AS n_players
FROM sq GROUP BY edition_id, page_id, table_idx
