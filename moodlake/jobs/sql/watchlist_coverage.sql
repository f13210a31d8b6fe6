WITH w AS (SELECT lower(community) AS community, bool_or(enabled) AS enabled FROM watchlist GROUP BY 1),
     a AS (SELECT DISTINCT ON (seq) * FROM fetched_posts),
     f AS (SELECT lower(subreddit) AS community, count(*) AS rows,
                  count(DISTINCT CASE WHEN id <> '' THEN id END) AS posts, max(ingest_ts) AS last_seen
           FROM a GROUP BY 1)
SELECT w.community, w.enabled, coalesce(f.rows, 0) AS rows, coalesce(f.posts, 0) AS posts, f.last_seen
FROM w LEFT JOIN f USING (community)
