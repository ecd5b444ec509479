SELECT page_id, card_idx,
       CASE WHEN NOT walkover AND regexp_matches(t, '^[0-9]{1,2}:[0-9]{2}$')
                 AND split_part(t, ':', 1)::INT BETWEEN 0 AND 23 AND split_part(t, ':', 2)::INT BETWEEN 0 AND 59
            THEN lpad(split_part(t, ':', 1), 2, '0') || ':' || split_part(t, ':', 2) END AS kickoff
FROM (
    SELECT page_id, card_idx, walkover,
           regexp_replace(replace(substr(time_text, 1, 5), chr(160), ''), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS t
    FROM mc
)
