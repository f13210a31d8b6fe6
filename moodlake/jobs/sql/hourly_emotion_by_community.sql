WITH counts AS (
  SELECT lower(subreddit) AS community, date_trunc('hour', created_at) AS hour, emotion_label, count(*) AS posts FROM posts GROUP BY 1, 2, 3
)
SELECT community, hour, emotion_label, posts, posts / sum(posts) OVER (PARTITION BY community, hour) AS share FROM counts
