WITH a AS (SELECT DISTINCT ON (seq) * FROM fetched_posts),
     p AS (
       SELECT arg_max(seq, seq) AS seq, id, arg_max(created_utc, seq) AS created_utc, arg_max(subreddit, seq) AS subreddit
       FROM a WHERE id <> '' GROUP BY id
       UNION ALL
       SELECT seq, id, created_utc, subreddit FROM a WHERE id IS NULL OR id = ''
     ),
     w AS (SELECT lower(community) AS community, max(limit_per_call) AS lim FROM watchlist WHERE enabled GROUP BY 1),
     r AS (
       SELECT w.community, CAST(row_number() OVER (PARTITION BY w.community ORDER BY p.created_utc DESC, p.seq DESC) AS INTEGER) AS rank,
              p.seq, p.id, p.created_utc, w.lim
       FROM p JOIN w ON lower(p.subreddit) = w.community
     )
SELECT community, rank, seq, id, created_utc FROM r WHERE rank <= lim
