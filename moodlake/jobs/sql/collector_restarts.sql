WITH l AS (SELECT DISTINCT ON (path, line_no) * FROM collector_logs),
     m AS (
       SELECT path, line_no, split_part(path, '/', 2) AS host,
              regexp_extract(line, '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[INFO\] \[METRICS\] Processed: (\d+) \| Deduped: (\d+) \((\d+(?:\.\d+)?)%\) \| Errors: (\d+) \| Rate: (\d+(?:\.\d+)?) events/min \| Elapsed: (\d+(?:\.\d+)?)s$',
                             ['ts', 'p']) AS g
       FROM l
     ),
     s AS (
       SELECT host, strptime(g.ts, '%Y-%m-%d %H:%M:%S') AS ts, path, line_no, CAST(g.p AS BIGINT) AS processed
       FROM m WHERE g.ts <> ''
     ),
     d AS (
       SELECT *, lag(processed) OVER (PARTITION BY host ORDER BY ts, path, line_no) AS prev FROM s
     )
SELECT host, CAST(ts AS DATE) AS day, count(*) AS metric_lines, count(*) FILTER (WHERE processed < prev) AS restarts
FROM d GROUP BY 1, 2
