WITH o AS (SELECT DISTINCT ON (seq) seq, host, ingest_ts, epoch_us(ingest_ts) AS t FROM outcomes),
     w AS (
       SELECT r.seq, r.host, r.ingest_ts, r.t, count(*) AS n, min(e.t) AS first_t
       FROM o r JOIN o e
         ON e.host = r.host AND e.t >= r.t - 60000000 AND (e.t < r.t OR (e.t = r.t AND e.seq <= r.seq))
       GROUP BY r.seq, r.host, r.ingest_ts, r.t
     )
SELECT seq, host, ingest_ts,
       CASE WHEN t - first_t > 0 THEN 60.0 * n / ((t - first_t) / 1e6) ELSE 0.0 END AS rate
FROM w
