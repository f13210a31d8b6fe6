WITH c AS (
  SELECT subreddit, count(*) AS count, max(created_at) AS newest,
         count(*) FILTER (WHERE emotion_label = 'joy') AS joy,
         count(*) FILTER (WHERE emotion_label = 'anger') AS anger,
         count(*) FILTER (WHERE emotion_label = 'sadness') AS sadness,
         count(*) FILTER (WHERE emotion_label = 'fear') AS fear,
         count(*) FILTER (WHERE emotion_label = 'love') AS love
  FROM posts GROUP BY subreddit
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, newest DESC NULLS LAST, subreddit ASC) AS INTEGER) AS rank,
       subreddit, count, joy, anger, sadness, fear, love
FROM c
ORDER BY count DESC, newest DESC NULLS LAST, subreddit ASC
LIMIT 8
