WITH l AS (SELECT DISTINCT ON (path, line_no) * FROM event_lines),
     p AS (
       SELECT path, TRY_CAST(line AS JSON) AS j FROM l
     ),
     d AS (
       SELECT regexp_extract(path, '(?:^|/)(\d{4})/(\d{2})/(\d{2})/(?:\d{2}/)?[^/]+$', ['y', 'm', 'd']) AS g, j FROM p
       WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.emotion_prediction') = 'OBJECT'
         AND json_type(j, '$.emotion_prediction.error') = 'VARCHAR'
     )
SELECT TRY_CAST(g.y || '-' || g.m || '-' || g.d AS DATE) AS day, json_extract_string(j, '$.emotion_prediction.error') AS error,
       count(*) AS lines
FROM d GROUP BY 1, 2
