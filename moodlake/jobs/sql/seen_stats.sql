SELECT count(DISTINCT key) FILTER (WHERE kind = 'id') AS unique_ids,
       count(DISTINCT key) FILTER (WHERE kind = 'hash') AS unique_hashes
FROM seen_keys
