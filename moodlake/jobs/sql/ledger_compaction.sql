SELECT kind, key, min(batch_id) AS first_batch, count(*) AS times
FROM seen_keys
GROUP BY kind, key
