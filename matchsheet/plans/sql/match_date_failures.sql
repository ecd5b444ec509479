, d AS (
    SELECT edition_id,
           try_strptime(regexp_replace(regexp_replace(replace(regexp_replace(date_text, '\([0-9]{4}-[0-9]{2}-[0-9]{2}\)', '', 'g'),
                    chr(160), ' '), '[\s\x{00A0}]+', ' ', 'g'), '^ | $', '', 'g'), '%d %B %Y') AS md
    FROM mc
)
SELECT edition_id, count(*) FILTER (WHERE md IS NULL)::BIGINT AS n_failed, count(*)::BIGINT AS n_cards
FROM d GROUP BY edition_id HAVING count(*) FILTER (WHERE md IS NULL) > 0
