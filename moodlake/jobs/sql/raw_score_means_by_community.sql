WITH r AS (
  SELECT subreddit,
         TRY_CAST(json_extract(raw_data, '$.emotion_prediction.raw_scores.sadness') AS DOUBLE) AS sadness,
         TRY_CAST(json_extract(raw_data, '$.emotion_prediction.raw_scores.joy') AS DOUBLE) AS joy,
         TRY_CAST(json_extract(raw_data, '$.emotion_prediction.raw_scores.love') AS DOUBLE) AS love,
         TRY_CAST(json_extract(raw_data, '$.emotion_prediction.raw_scores.anger') AS DOUBLE) AS anger,
         TRY_CAST(json_extract(raw_data, '$.emotion_prediction.raw_scores.fear') AS DOUBLE) AS fear,
         TRY_CAST(json_extract(raw_data, '$.emotion_prediction.raw_scores.unknown') AS DOUBLE) AS unknown
  FROM posts
)
SELECT subreddit, count(*) AS posts, avg(sadness) AS sadness, avg(joy) AS joy, avg(love) AS love,
       avg(anger) AS anger, avg(fear) AS fear, avg(unknown) AS unknown
FROM r
WHERE sadness IS NOT NULL AND joy IS NOT NULL AND love IS NOT NULL AND anger IS NOT NULL
  AND fear IS NOT NULL AND unknown IS NOT NULL
GROUP BY subreddit
