WITH a AS (SELECT DISTINCT ON (seq) * FROM fetched_posts),
     p AS (
       SELECT arg_max(seq, seq) AS seq, id, arg_max(created_utc, seq) AS created_utc, arg_max(subreddit, seq) AS subreddit,
              arg_max(title, seq) AS title, arg_max(selftext, seq) AS selftext
       FROM a WHERE id <> '' GROUP BY id
       UNION ALL
       SELECT seq, id, created_utc, subreddit, title, selftext FROM a WHERE id IS NULL OR id = ''
     ),
     e AS (
       SELECT lower(community) AS community, limit_per_call,
              list_filter(regexp_split_to_array(lower(coalesce(query, '')), '[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda t: t <> '') AS terms
       FROM watchlist WHERE enabled
     ),
     lim AS (SELECT community, max(limit_per_call) AS lim FROM e GROUP BY 1),
     m AS (
       SELECT DISTINCT e.community, p.seq, p.id, p.created_utc
       FROM p JOIN e ON lower(p.subreddit) = e.community
       WHERE list_bool_and(list_transform(e.terms, lambda t: contains(lower(p.title || ' ' || coalesce(p.selftext, '')), t))) IS NOT FALSE
     ),
     r AS (
       SELECT m.community, CAST(row_number() OVER (PARTITION BY m.community ORDER BY m.created_utc DESC, m.seq DESC) AS INTEGER) AS rank,
              m.seq, m.id, m.created_utc, lim.lim
       FROM m JOIN lim USING (community)
     )
SELECT community, rank, seq, id, created_utc FROM r WHERE rank <= lim
