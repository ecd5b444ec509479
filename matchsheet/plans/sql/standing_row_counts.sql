, expected_rows AS (
    SELECT format, sum(run_length)::BIGINT AS expected
    FROM (SELECT DISTINCT ON (format, kind, seq) * FROM format_runs)
    WHERE kind = 'standing_group' GROUP BY format
), actual_rows AS (
    SELECT edition_id, count(*)::BIGINT AS actual FROM kr WHERE year NOT IN (1934, 1938) GROUP BY edition_id
)
SELECT e.edition_id, coalesce(x.expected, 0)::BIGINT AS expected, coalesce(a.actual, 0)::BIGINT AS actual,
       CASE WHEN coalesce(x.expected, 0) = coalesce(a.actual, 0) THEN 'ok' ELSE 'mismatch' END AS status
FROM editions e LEFT JOIN expected_rows x USING (format) LEFT JOIN actual_rows a USING (edition_id)
WHERE e.year NOT IN (1934, 1938)
