WITH a AS (SELECT DISTINCT ON (seq) * FROM fetched_posts WHERE id <> ''),
     f AS (SELECT id, arg_min(lower(subreddit), seq) AS community, arg_min(created_utc, seq) AS created_utc,
                  arg_min(ingest_ts, seq) AS ingest_ts FROM a GROUP BY id),
     l AS (SELECT community, epoch_us(ingest_ts) / 1e6 - created_utc AS lag FROM f WHERE created_utc <> 0),
     r AS (SELECT community, lag, row_number() OVER (PARTITION BY community ORDER BY lag) AS pos,
                  count(*) OVER (PARTITION BY community) AS n FROM l)
SELECT community, count(*) AS posts, avg(lag) AS mean_lag,
       max(lag) FILTER (WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)) AS median_lag,
       max(lag) AS max_lag, count(*) FILTER (WHERE lag > 86400) AS late
FROM r GROUP BY community
