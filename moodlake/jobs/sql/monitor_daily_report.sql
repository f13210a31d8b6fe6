WITH f AS (
  SELECT split_part(path, '/', 1) AS host,
         TRY_CAST(regexp_extract(path, '(?:^|/)(\d{4})/(\d{2})/(\d{2})/(?:\d{2}/)?[^/]+$', 1) || '-' ||
                  regexp_extract(path, '(?:^|/)(\d{4})/(\d{2})/(\d{2})/(?:\d{2}/)?[^/]+$', 2) || '-' ||
                  regexp_extract(path, '(?:^|/)(\d{4})/(\d{2})/(\d{2})/(?:\d{2}/)?[^/]+$', 3) AS DATE) AS day,
         size_bytes, modified_at
  FROM lake_files
), lake AS (
  SELECT host, day, count(*) AS files, round_even(sum(size_bytes) / 1048576.0, 2) AS mib, max(modified_at) AS last_modified
  FROM f WHERE day IS NOT NULL GROUP BY 1, 2
), l AS (SELECT DISTINCT ON (path, line_no) * FROM collector_logs),
t AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY line_no DESC) AS back FROM l),
v AS (
  SELECT path,
         arg_max({'v': TRY_CAST(nullif(regexp_extract(line, 'Processed:\s*(\d+)', 1), '') AS BIGINT)}, CASE WHEN contains(line, 'Processed:') THEN line_no END).v AS processed,
         arg_max({'v': TRY_CAST(nullif(regexp_extract(line, 'Deduped:\s*(\d+)', 1), '') AS BIGINT)}, CASE WHEN contains(line, 'Deduped:') THEN line_no END).v AS deduped,
         arg_max({'v': TRY_CAST(nullif(regexp_extract(line, 'Errors:\s*(\d+)', 1), '') AS BIGINT)}, CASE WHEN contains(line, 'Errors:') THEN line_no END).v AS errors
  FROM t WHERE back <= 20 GROUP BY path
), logs AS (
  SELECT split_part(path, '/', 2) AS host,
         TRY_CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS day,
         coalesce(processed, 0) AS processed, coalesce(deduped, 0) AS deduped, coalesce(errors, 0) AS errors,
         round_even(coalesce(processed, 0) / 60.0, 1) AS rate
  FROM v
)
SELECT coalesce(lake.host, logs.host) AS host, coalesce(lake.day, logs.day) AS day,
       coalesce(files, 0) AS files, coalesce(mib, 0.0) AS mib, last_modified,
       coalesce(processed, 0) AS processed, coalesce(deduped, 0) AS deduped, coalesce(errors, 0) AS errors,
       coalesce(rate, 0.0) AS rate
FROM lake FULL OUTER JOIN logs ON lake.host = logs.host AND lake.day = logs.day
