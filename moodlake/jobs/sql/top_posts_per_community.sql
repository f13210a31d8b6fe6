SELECT community, rank, post_id, engagement_score, emotion_label FROM (
  SELECT lower(subreddit) AS community,
         CAST(row_number() OVER (PARTITION BY lower(subreddit) ORDER BY engagement_score DESC, post_id ASC) AS INTEGER) AS rank,
         post_id, engagement_score, emotion_label
  FROM posts WHERE engagement_score IS NOT NULL
) WHERE rank <= 3
