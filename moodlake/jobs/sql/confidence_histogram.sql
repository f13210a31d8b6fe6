SELECT emotion_label, least(floor(emotion_score * 10), 9) / 10.0 AS band,
       count(*) AS posts, avg(emotion_score) AS mean_score
FROM posts
WHERE emotion_score IS NOT NULL
GROUP BY 1, 2
