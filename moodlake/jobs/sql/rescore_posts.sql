WITH tokens AS (
  SELECT *, regexp_extract_all(text, '[\p{L}\p{N}_]+') AS words FROM posts
), weights AS (
  SELECT *, list_transform(['sad', 'happy', 'love', 'angry', 'afraid'], lambda cue: 1 + 4 * len(list_filter(words, lambda w: w = cue))) || [2] AS w FROM tokens
), best AS (
  SELECT *, list_max(w) AS top, ['sadness', 'joy', 'love', 'anger', 'fear', 'unknown'][list_position(w, list_max(w))] AS label FROM weights
)
SELECT post_id, emotion_label AS old_label, emotion_score AS old_score, label AS emotion_label, top / list_sum(w) AS emotion_score,
       emotion_label IS DISTINCT FROM label AS changed
FROM best
