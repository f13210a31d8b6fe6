WITH l AS (SELECT DISTINCT ON (path, line_no) * FROM collector_logs),
     m AS (
       SELECT path, line_no,
              regexp_extract(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[INFO\] \[METRICS\] Processed: (\d+) \| Deduped: (\d+) \((\d+(?:\.\d+)?)%\) \| Errors: (\d+) \| Rate: (\d+(?:\.\d+)?) events/min \| Elapsed: (\d+(?:\.\d+)?)s$',
                             ['ts', 'p', 'd', 'pct', 'e', 'r', 'el']) AS g
       FROM l
     )
SELECT path, line_no, split_part(path, '/', 2) AS host,
       CAST(strptime(g.ts, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
       CAST(g.p AS BIGINT) AS processed, CAST(g.d AS BIGINT) AS deduped, CAST(g.pct AS DOUBLE) AS dedup_pct,
       CAST(g.e AS BIGINT) AS errors, CAST(g.r AS DOUBLE) AS rate, CAST(g.el AS DOUBLE) AS elapsed_sec
FROM m WHERE g.ts <> ''
