SELECT page_id, table_idx, row_idx,
       coalesce(regexp_matches(player, '[\s\x{00A0}]\((?i:c|captain)\)'), false) AS captain,
       regexp_replace(regexp_replace(player, '[\s\x{00A0}]\((?i:c|captain)\)', '', 'g'),
                      '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS player_text
FROM sq
