WITH l AS (SELECT DISTINCT ON (path, line_no) * FROM collector_logs),
     t AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY line_no DESC) AS back FROM l),
     tail AS (SELECT * FROM t WHERE back <= 20),
     v AS (
       SELECT path,
              arg_max({'v': TRY_CAST(nullif(regexp_extract(line, 'Processed:[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(\d+)', 1), '') AS BIGINT)}, CASE WHEN contains(line, 'Processed:') THEN line_no END).v AS processed,
              arg_max({'v': TRY_CAST(nullif(regexp_extract(line, 'Deduped:[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(\d+)', 1), '') AS BIGINT)}, CASE WHEN contains(line, 'Deduped:') THEN line_no END).v AS deduped,
              arg_max({'v': TRY_CAST(nullif(regexp_extract(line, 'Errors:[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*(\d+)', 1), '') AS BIGINT)}, CASE WHEN contains(line, 'Errors:') THEN line_no END).v AS errors
       FROM tail GROUP BY path
     )
SELECT path, coalesce(processed, 0) AS processed, coalesce(deduped, 0) AS deduped, coalesce(errors, 0) AS errors,
       round_even(coalesce(processed, 0) / 60.0, 1) AS rate
FROM v
