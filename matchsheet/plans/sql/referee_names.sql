SELECT page_id, card_idx,
       CASE WHEN NOT walkover THEN nullif(regexp_replace(replace(regexp_replace(regexp_replace(referee_text,
            '^(?i:referee|ref):', ''), '(?s)\(.*\)', ''), chr(160), ' '), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') END AS referee
FROM mc
