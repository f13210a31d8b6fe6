SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, emotion_label ASC) AS INTEGER) AS rank,
       emotion_label, count(*) AS posts
FROM posts
GROUP BY emotion_label
