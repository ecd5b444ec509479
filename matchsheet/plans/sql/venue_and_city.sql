SELECT page_id, card_idx,
       CASE WHEN len(location_links) >= 1 THEN regexp_replace(location_links[1], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') END AS venue,
       CASE WHEN len(location_links) >= 2 THEN regexp_replace(location_links[2], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
            WHEN len(location_links) = 1 AND year = 1930 THEN 'Montevideo' END AS city
FROM mc
