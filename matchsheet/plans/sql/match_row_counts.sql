SELECT e.edition_id, x.expected::BIGINT AS expected, coalesce(a.actual, 0)::BIGINT AS actual,
       CASE WHEN x.expected = coalesce(a.actual, 0) THEN 'ok' ELSE 'mismatch' END AS status
FROM editions e
LEFT JOIN (SELECT format, coalesce(sum(run_length), 0) + count(*) FILTER (WHERE run_length IS NULL) AS expected
           FROM (SELECT DISTINCT ON (format, kind, seq) * FROM format_runs) WHERE kind = 'match_stage' GROUP BY format) x
  USING (format)
LEFT JOIN (SELECT edition_id, count(*) AS actual FROM mc GROUP BY edition_id) a USING (edition_id)
WHERE e.year <> 1990
