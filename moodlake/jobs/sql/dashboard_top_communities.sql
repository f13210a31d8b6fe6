WITH s AS (
  SELECT row_number() OVER (ORDER BY created_at DESC, post_id ASC) AS pos,
         coalesce(json_extract_string(raw_data, '$.meta.subreddit'), 'unknown') AS community, emotion_label
  FROM posts ORDER BY created_at DESC, post_id ASC LIMIT 500
), c AS (
  SELECT community, count(*) AS count, min(pos) AS first_pos,
         count(*) FILTER (WHERE emotion_label = 'joy') AS joy,
         count(*) FILTER (WHERE emotion_label = 'anger') AS anger,
         count(*) FILTER (WHERE emotion_label = 'sadness') AS sadness,
         count(*) FILTER (WHERE emotion_label = 'fear') AS fear,
         count(*) FILTER (WHERE emotion_label = 'love') AS love
  FROM s GROUP BY community
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, first_pos ASC) AS INTEGER) AS rank,
       community AS subreddit, count, joy, anger, sadness, fear, love
FROM c ORDER BY count DESC, first_pos ASC LIMIT 8
