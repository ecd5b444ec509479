, c AS (
    SELECT edition_id, regexp_replace(club, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS club,
           nullif(regexp_replace(replace(heading, '[edit]', ''), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS country
    FROM sq
)
SELECT club, edition_id, count(*)::BIGINT AS n_players, count(DISTINCT country)::BIGINT AS n_countries
FROM c WHERE club IS NOT NULL AND club <> '' GROUP BY club, edition_id
