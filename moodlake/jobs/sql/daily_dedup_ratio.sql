WITH o AS (SELECT DISTINCT ON (seq) * FROM outcomes)
SELECT host, CAST(timezone('UTC', ingest_ts) AS DATE) AS day, count(*) AS processed,
       count(*) FILTER (WHERE status = 'duplicate') AS duplicates,
       count(*) FILTER (WHERE status = 'error') AS errors,
       round_even(100.0 * count(*) FILTER (WHERE status = 'duplicate') / count(*), 2) AS dedup_pct
FROM o GROUP BY 1, 2
