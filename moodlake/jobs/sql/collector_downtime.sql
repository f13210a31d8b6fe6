WITH o AS (SELECT DISTINCT ON (seq) seq, host, ingest_ts FROM outcomes),
     l AS (SELECT host, lag(ingest_ts) OVER (PARTITION BY host ORDER BY ingest_ts, seq) AS gap_start, ingest_ts AS gap_end FROM o)
SELECT host, gap_start, gap_end, epoch(gap_end) - epoch(gap_start) AS seconds
FROM l WHERE epoch(gap_end) - epoch(gap_start) > 1800
