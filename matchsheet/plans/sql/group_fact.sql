, rows AS (
    SELECT s.*, k.result,
           regexp_replace(replace(translate(s.f_gd, '–—−', '---'), '+', ''), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS gd_text,
           regexp_replace(replace(s.f_pts, '[a]', ''), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS pts_text,
           regexp_replace(s.f_pos, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS pos_text,
           regexp_replace(s.cells[list_position(s.hdr, 'Pld')], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS pld_text,
           regexp_replace(s.cells[list_position(s.hdr, 'W')], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS w_text,
           regexp_replace(s.cells[list_position(s.hdr, 'D')], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS d_text,
           regexp_replace(s.cells[list_position(s.hdr, 'L')], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS l_text,
           regexp_replace(s.cells[list_position(s.hdr, 'GF')], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS gf_text,
           regexp_replace(s.cells[list_position(s.hdr, 'GA')], '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS ga_text
    FROM std_labelled s JOIN krs k USING (page_id, table_idx, row_idx)
    WHERE s.year NOT IN (1934, 1938)
)
SELECT (row_number() OVER (ORDER BY r.year, r.edition_id, r.table_idx, r.row_idx) - 1)::BIGINT AS group_id,
       r.edition_id, tk.tournament_id, t.team_id, r.team, r.group_label,
       CASE WHEN r.year NOT IN (1950, 1974, 1978, 1982) THEN '1'
            WHEN coalesce(regexp_matches(r.group_label, '[1-6]'), false) THEN '1'
            WHEN coalesce(regexp_matches(r.group_label, '\p{L}'), false) THEN '2'
            ELSE '0' END AS gs_round,
       CASE WHEN regexp_matches(pos_text, '^[+-]?[0-9]+$') THEN TRY_CAST(pos_text AS INTEGER) END AS pos,
       CASE WHEN regexp_matches(pld_text, '^[+-]?[0-9]+$') THEN TRY_CAST(pld_text AS INTEGER) END AS pld,
       CASE WHEN regexp_matches(w_text, '^[+-]?[0-9]+$') THEN TRY_CAST(w_text AS INTEGER) END AS w,
       CASE WHEN regexp_matches(d_text, '^[+-]?[0-9]+$') THEN TRY_CAST(d_text AS INTEGER) END AS d,
       CASE WHEN regexp_matches(l_text, '^[+-]?[0-9]+$') THEN TRY_CAST(l_text AS INTEGER) END AS l,
       CASE WHEN regexp_matches(gf_text, '^[+-]?[0-9]+$') THEN TRY_CAST(gf_text AS INTEGER) END AS gf,
       CASE WHEN regexp_matches(ga_text, '^[+-]?[0-9]+$') THEN TRY_CAST(ga_text AS INTEGER) END AS ga,
       CASE WHEN r.year IN (1958, 1962, 1966) THEN 0
            WHEN gd_text IS NULL OR gd_text = '' THEN 0
            WHEN regexp_matches(gd_text, '^[+-]?[0-9]+$') THEN TRY_CAST(gd_text AS INTEGER) END AS gd,
       CASE WHEN regexp_matches(pts_text, '^[+-]?[0-9]+$') THEN TRY_CAST(pts_text AS INTEGER) END AS pts,
       rp.category
FROM rows r
LEFT JOIN tournament_keys tk ON tk.edition_id = r.edition_id
LEFT JOIN team_keys t ON t.team = r.team
LEFT JOIN result_phrases rp ON rp.phrase = r.result
