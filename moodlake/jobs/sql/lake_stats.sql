WITH d AS (
  SELECT *, regexp_extract(path, '(?:^|/)(\d{4})/(\d{2})/(\d{2})/(?:\d{2}/)?[^/]+$', ['y', 'm', 'd']) AS p FROM lake_files
)
SELECT TRY_CAST(p.y || '-' || p.m || '-' || p.d AS DATE) AS day, count(*) AS files,
       round_even(sum(size_bytes) / 1048576.0, 2) AS mib, max(modified_at) AS last_modified
FROM d WHERE p.y <> '' AND TRY_CAST(p.y || '-' || p.m || '-' || p.d AS DATE) IS NOT NULL
GROUP BY 1
