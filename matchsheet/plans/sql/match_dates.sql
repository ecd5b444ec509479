SELECT page_id, card_idx,
       try_strptime(regexp_replace(regexp_replace(replace(regexp_replace(date_text, '\([0-9]{4}-[0-9]{2}-[0-9]{2}\)', '', 'g'),
                    chr(160), ' '), '[\s\x{00A0}]+', ' ', 'g'), '^ | $', '', 'g'), '%d %B %Y')::DATE AS match_date
FROM mc
