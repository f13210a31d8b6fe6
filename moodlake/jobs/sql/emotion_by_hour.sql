WITH t AS (
  SELECT emotion_label, json_extract_string(raw_data, '$.timestamp') AS ts FROM posts
)
SELECT CAST(hour(timezone('UTC', TRY_CAST(ts AS TIMESTAMPTZ))) AS INTEGER) AS hour, emotion_label, count(*) AS posts
FROM t
WHERE regexp_matches(ts, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$')
  AND TRY_CAST(ts AS TIMESTAMPTZ) IS NOT NULL
GROUP BY 1, 2
