WITH ordered AS (
  SELECT 'desc' AS sort, row_number() OVER (ORDER BY created_at DESC, post_id) AS pos, emotion_label, raw_data FROM posts
  UNION ALL
  SELECT 'asc', row_number() OVER (ORDER BY created_at, post_id), emotion_label, raw_data FROM posts
), shown AS (
  SELECT sort, pos, emotion_label, coalesce(json_extract_string(raw_data, '$.meta.subreddit'), 'unknown') AS community
  FROM ordered WHERE pos <= 500
), emotions AS (
  SELECT sort, emotion_label AS name, count(*) AS value, row_number() OVER (PARTITION BY sort ORDER BY count(*) DESC, min(pos)) AS rank
  FROM shown GROUP BY sort, emotion_label
), communities AS (
  SELECT sort, community AS name, count(*) AS value, row_number() OVER (PARTITION BY sort ORDER BY count(*) DESC, min(pos)) AS rank,
         count(*) FILTER (WHERE emotion_label = 'joy') AS joy, count(*) FILTER (WHERE emotion_label = 'anger') AS anger,
         count(*) FILTER (WHERE emotion_label = 'sadness') AS sadness, count(*) FILTER (WHERE emotion_label = 'fear') AS fear,
         count(*) FILTER (WHERE emotion_label = 'love') AS love
  FROM shown GROUP BY sort, community
), sorts AS (SELECT unnest(['desc', 'asc']) AS sort)
SELECT sort, 'emotion' AS panel, CAST(rank AS INTEGER) AS rank, name, value,
       NULL::BIGINT AS joy, NULL::BIGINT AS anger, NULL::BIGINT AS sadness, NULL::BIGINT AS fear, NULL::BIGINT AS love
FROM emotions
UNION ALL SELECT sort, 'community', CAST(rank AS INTEGER), name, value, joy, anger, sadness, fear, love FROM communities WHERE rank <= 8
UNION ALL SELECT sort, 'headline', 1, 'total', count(pos), NULL, NULL, NULL, NULL, NULL FROM sorts LEFT JOIN shown USING (sort) GROUP BY sort
UNION ALL SELECT sort, 'headline', 2, 'communities', count(DISTINCT community), NULL, NULL, NULL, NULL, NULL
FROM sorts LEFT JOIN shown USING (sort) GROUP BY sort
UNION ALL SELECT sort, 'headline', 3, coalesce(name, 'N/A'), coalesce(value, 0), NULL, NULL, NULL, NULL, NULL
FROM sorts LEFT JOIN (FROM emotions WHERE rank = 1) USING (sort)
