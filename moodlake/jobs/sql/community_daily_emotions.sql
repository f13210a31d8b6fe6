SELECT lower(subreddit) AS community, CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS count,
       count(*) FILTER (WHERE emotion_label = 'joy') AS joy,
       count(*) FILTER (WHERE emotion_label = 'anger') AS anger,
       count(*) FILTER (WHERE emotion_label = 'sadness') AS sadness,
       count(*) FILTER (WHERE emotion_label = 'fear') AS fear,
       count(*) FILTER (WHERE emotion_label = 'love') AS love
FROM posts
GROUP BY 1, 2
