WITH d AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, emotion_label FROM posts)
SELECT day, emotion_label, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM d
GROUP BY day, emotion_label
