-- Shared definitions: editions unpivoted to pages, the pages that have cells, which of them is
-- current for its url, the de-duplicated cell rows of current squads and results pages, labelled
-- match cards, and the rows of kept standings tables with normalized headers.
WITH ep AS (
    SELECT edition_id, 'squads' AS kind, squads_url AS url, year, label, format, competition FROM editions
    UNION ALL
    SELECT edition_id, 'results' AS kind, results_url AS url, year, label, format, competition FROM editions
), cell_pages AS (
    SELECT page_id FROM squad_cells UNION SELECT page_id FROM standing_cells UNION SELECT page_id FROM match_cards
), cp AS (
    SELECT c.page_id, p.url, p.fetched_at FROM cell_pages c LEFT JOIN page_store p USING (page_id)
), ranked AS (
    SELECT page_id, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM cp WHERE url IS NOT NULL
), pe AS (
    SELECT cp.page_id, cp.url, ep.edition_id, ep.kind,
           (cp.url IS NULL OR r.rn = 1) AS current, ep.year, ep.format, ep.competition, ep.label
    FROM cp LEFT JOIN ranked r USING (page_id) LEFT JOIN ep ON ep.url = cp.url
), sq AS (
    SELECT DISTINCT ON (s.page_id, s.table_idx, s.row_idx) s.*, pe.edition_id, pe.year, pe.format, pe.competition
    FROM squad_cells s JOIN pe ON pe.page_id = s.page_id AND pe.current AND pe.kind = 'squads'
), mc AS (
    SELECT DISTINCT ON (m.page_id, m.card_idx) m.*, pe.edition_id, pe.year, pe.format, pe.competition,
           coalesce(lower(m.score) LIKE '%w/o%', false) AS walkover
    FROM match_cards m JOIN pe ON pe.page_id = m.page_id AND pe.current AND pe.kind = 'results'
), mcs AS (
    SELECT mc.*,
           CASE WHEN len(regexp_extract_all(coalesce(score, ''), '[0-9]+')) = 2
                THEN regexp_extract_all(score, '[0-9]+')[1]::INT END AS home_score,
           CASE WHEN len(regexp_extract_all(coalesce(score, ''), '[0-9]+')) = 2
                THEN regexp_extract_all(score, '[0-9]+')[2]::INT END AS away_score,
           CASE WHEN len(regexp_extract_all(coalesce(goal_rows[2], ''), '[0-9]+')) >= 2
                THEN regexp_extract_all(goal_rows[2], '[0-9]+')[1]::INT END AS home_pks,
           CASE WHEN len(regexp_extract_all(coalesce(goal_rows[2], ''), '[0-9]+')) >= 2
                THEN regexp_extract_all(goal_rows[2], '[0-9]+')[2]::INT END AS away_pks,
           regexp_replace(home, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS home_t,
           regexp_replace(away, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS away_t
    FROM mc
), mw AS (
    SELECT mcs.*,
           CASE WHEN walkover OR home_score IS NULL OR away_score IS NULL THEN NULL
                WHEN home_score > away_score THEN home_t
                WHEN away_score > home_score THEN away_t
                WHEN home_pks > away_pks THEN home_t
                WHEN away_pks > home_pks THEN away_t
                ELSE 'Draw' END AS winner
    FROM mcs
), stage_runs AS (
    SELECT format, label, lo, CASE WHEN run_length IS NOT NULL THEN lo + run_length END AS hi, kind
    FROM (
        SELECT format, kind, seq, label, run_length,
               coalesce(sum(run_length) OVER w, 0) AS lo,
               coalesce(max(CASE WHEN run_length IS NULL THEN 1 ELSE 0 END) OVER w, 0) AS open_before
        FROM (SELECT DISTINCT ON (format, kind, seq) * FROM format_runs)
        WINDOW w AS (PARTITION BY format, kind ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ) WHERE open_before = 0
), mo AS (
    SELECT mw.*, (row_number() OVER (PARTITION BY page_id ORDER BY card_idx) - 1)::INT AS ordinal FROM mw
), ml AS (
    SELECT mo.*,
           coalesce((SELECT r.label FROM stage_runs r WHERE r.kind = 'match_stage' AND r.format = mo.format
                     AND mo.ordinal >= r.lo AND (r.hi IS NULL OR mo.ordinal < r.hi)), 'Final') AS stage,
           (SELECT r.label FROM stage_runs r WHERE r.kind = 'match_group' AND r.format = mo.format
                     AND mo.ordinal >= r.lo AND (r.hi IS NULL OR mo.ordinal < r.hi)) AS group_label
    FROM mo
), stc AS (
    SELECT DISTINCT ON (s.page_id, s.table_idx, s.row_idx) s.*, pe.edition_id, pe.year, pe.format
    FROM standing_cells s JOIN pe ON pe.page_id = s.page_id AND pe.current AND pe.kind = 'results'
), stt AS (
    SELECT page_id, table_idx, any_value(year) AS year, min(table_style) AS table_style, min(headers) AS headers,
           count(DISTINCT row_idx)::BIGINT AS n_rows
    FROM stc GROUP BY page_id, table_idx
), stf AS (
    SELECT *,
           contains(regexp_replace(coalesce(table_style, ''), '[\s\x{00A0}]', '', 'g'), 'text-align:center')
               AND len(list_filter(headers, lambda h: contains(h, 'Team'))) > 0
               AND len(list_filter(headers, lambda h: contains(h, 'Grp'))) = 0 AS base,
           len(list_filter(headers, lambda h: contains(h, 'Qualification'))) > 0 AS qual,
           len(list_filter(headers, lambda h: contains(h, 'Final result'))) > 0 AS fin
    FROM stt
), kept AS (
    SELECT page_id, table_idx, n_rows, headers FROM (
        SELECT *, max(CASE WHEN base AND (qual OR fin) THEN table_idx END) OVER (PARTITION BY page_id) AS last_candidate
        FROM stf
    ) WHERE base AND (qual OR (year = 1950 AND fin AND table_idx = last_candidate))
), kr AS (
    SELECT stc.*, list_transform(stc.headers, lambda h:
               CASE WHEN regexp_replace(regexp_replace(h, '\[[0-9]+\]', '', 'g'), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
                         IN ('Qualification', 'Final result') THEN 'Result'
                    WHEN regexp_replace(regexp_replace(h, '\[[0-9]+\]', '', 'g'), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
                         = 'Teamvte' THEN 'Team'
                    ELSE regexp_replace(regexp_replace(h, '\[[0-9]+\]', '', 'g'), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
               END) AS hdr
    FROM stc JOIN kept USING (page_id, table_idx)
), krf AS (
    SELECT kr.*,
           cells[list_position(hdr, 'Team')] AS f_team,
           cells[list_position(hdr, 'Pos')] AS f_pos,
           cells[list_position(hdr, 'GD')] AS f_gd,
           cells[list_position(hdr, 'GR')] AS f_gr,
           cells[list_position(hdr, 'Pts')] AS f_pts,
           CASE WHEN list_position(hdr, 'Result') IS NOT NULL AND len(cells) >= list_position(hdr, 'Result')
                THEN {'v': cells[list_position(hdr, 'Result')]} END AS f_result
    FROM kr
), krr AS (
    SELECT krf.*,
           coalesce(nullif(regexp_replace((last_value(f_result IGNORE NULLS) OVER (
               PARTITION BY page_id, table_idx ORDER BY row_idx
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)).v, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), ''),
               'Eliminated') AS base_result
    FROM krf
), krs AS (
    SELECT krr.*,
           CASE WHEN year > 1970 AND coalesce(contains(f_pts, '[a]'), false)
                THEN base_result || ' (Fair Play Points)' ELSE base_result END AS result
    FROM krr
), births AS (
    SELECT sq.*, regexp_replace(replace(birth_age, chr(160), ' '), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS bt
    FROM sq
), birth_fields AS (
    SELECT births.*,
           (bt IS NULL OR bt = '' OR contains(lower(bt), 'unknown')) AS birth_missing,
           coalesce(regexp_matches(bt, '^(.*)\((age|aged|ages)\s+([0-9]+)\)$'), false) AS with_age,
           regexp_replace(regexp_extract(bt, '^(.*)\((age|aged|ages)\s+([0-9]+)\)$', 1),
                          '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS date_part
    FROM births
), birth_parsed AS (
    SELECT birth_fields.*,
           CASE WHEN birth_missing THEN NULL
                WHEN with_age THEN coalesce(try_strptime(date_part, '%d %B %Y'), try_strptime(date_part, '%B %d, %Y'))::DATE
                WHEN regexp_matches(bt, '^[0-9]{4}$') THEN make_date(bt::INTEGER, 1, 1)
           END AS birth_date,
           CASE WHEN birth_missing THEN NULL
                WHEN with_age THEN TRY_CAST(regexp_extract(bt, '^(.*)\((age|aged|ages)\s+([0-9]+)\)$', 3) AS INTEGER)
           END AS age
    FROM birth_fields
), std AS (
    SELECT krf.*,
           nullif(regexp_replace(replace(regexp_replace(f_team, ' \((H|C)\)', '', 'g'), chr(160), ' '),
                                 '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '') AS team,
           row_number() OVER (PARTITION BY page_id ORDER BY table_idx, row_idx) - 1 AS position
    FROM krf
), std_labelled AS (
    SELECT std.*,
           CASE WHEN year NOT IN (1934, 1938) THEN
               (SELECT r.label FROM stage_runs r WHERE r.kind = 'standing_group' AND r.format = std.format
                    AND std.position >= r.lo AND (r.hi IS NULL OR std.position < r.hi)) END AS group_label
    FROM std
), team_keys AS (
    SELECT n.team, coalesce(tc.code, upper(substr(n.team, 1, 3))) AS team_id
    FROM (SELECT DISTINCT team FROM std WHERE team IS NOT NULL AND team <> 'Match Drawn') n
    LEFT JOIN team_codes tc ON tc.team = n.team
    UNION ALL
    SELECT 'Match Drawn', 'Draw'
), tournament_keys AS (
    SELECT edition_id, upper(substr(substr(label, 1, length(label) - 5), 1, 3)) || '-' || right(label, 2) AS tournament_id
    FROM editions
)
