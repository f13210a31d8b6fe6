SELECT (SELECT count(*) FROM posts) AS total_posts,
       (SELECT count(DISTINCT subreddit) FROM posts) AS communities,
       coalesce((SELECT emotion_label FROM posts GROUP BY emotion_label ORDER BY count(*) DESC, emotion_label ASC LIMIT 1), 'N/A')
         AS dominant_emotion
