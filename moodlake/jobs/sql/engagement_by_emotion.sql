SELECT emotion_label, count(*) AS posts, avg(engagement_score) AS mean_score, avg(num_comments) AS mean_comments,
       CAST(sum(engagement_score) AS BIGINT) AS total_score
FROM posts
GROUP BY emotion_label
