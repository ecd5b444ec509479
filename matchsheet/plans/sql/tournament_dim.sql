SELECT edition_id,
       upper(substr(substr(label, 1, length(label) - 5), 1, 3)) || '-' || right(label, 2) AS tournament_id,
       TRY_CAST(right(label, 4) AS INT) AS year,
       substr(label, 1, length(label) - 5) AS host
FROM editions
