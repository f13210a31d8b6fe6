WITH sizes AS (
  SELECT emotion_label, count(*) AS size, (SELECT count(*) FROM posts) - count(*) AS others FROM posts GROUP BY emotion_label
), words AS (
  SELECT DISTINCT post_id, emotion_label, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS word FROM posts
), pairs AS (
  SELECT s.emotion_label, w.word, count(*) FILTER (WHERE w.emotion_label = s.emotion_label) AS posts,
         count(*) FILTER (WHERE w.emotion_label <> s.emotion_label) AS elsewhere, any_value(size) AS size, any_value(others) AS others
  FROM sizes s CROSS JOIN words w GROUP BY s.emotion_label, w.word
), leads AS (
  SELECT *, posts / size AS share, CASE WHEN others > 0 THEN elsewhere / others ELSE 0 END AS other_share FROM pairs
), ranked AS (
  SELECT *, round(share - other_share, 9) AS lead,
         row_number() OVER (PARTITION BY emotion_label ORDER BY round(share - other_share, 9) DESC, word) AS rank
  FROM leads WHERE round(share - other_share, 9) > 0
)
SELECT emotion_label, CAST(rank AS INTEGER) AS rank, word, posts, share, other_share, lead FROM ranked WHERE rank <= 20
