WITH a AS (SELECT DISTINCT ON (seq) * FROM fetched_posts WHERE id <> ''),
     f AS (SELECT id, lower(arg_min(subreddit, seq)) AS community, CAST(timezone('UTC', arg_min(ingest_ts, seq)) AS DATE) AS day
           FROM a GROUP BY id),
     e AS (SELECT CAST(timezone('UTC', max(ingest_ts)) AS DATE) AS end_day FROM fetched_posts),
     t AS (SELECT f.community, date_diff('day', f.day, e.end_day) AS age FROM f, e),
     win AS (SELECT community, age BETWEEN 0 AND 6 AS is_recent, age BETWEEN 7 AND 13 AS is_prior FROM t WHERE age BETWEEN 0 AND 13),
     tot AS (SELECT count(*) FILTER (WHERE is_recent) AS tr, count(*) FILTER (WHERE is_prior) AS tp FROM win),
     per AS (SELECT community, count(*) FILTER (WHERE is_recent) AS recent, count(*) FILTER (WHERE is_prior) AS prior FROM win GROUP BY 1)
SELECT community, recent, prior,
       CASE WHEN tr > 0 THEN recent / tr ELSE 0.0 END AS recent_share,
       CASE WHEN tp > 0 THEN prior / tp ELSE 0.0 END AS prior_share,
       (CASE WHEN tr > 0 THEN recent / tr ELSE 0.0 END) - (CASE WHEN tp > 0 THEN prior / tp ELSE 0.0 END) AS shift
FROM per, tot
