SELECT CAST(row_number() OVER (ORDER BY created_at ASC, post_id ASC) AS INTEGER) AS rank, post_id, created_at
FROM posts
ORDER BY created_at ASC, post_id ASC
LIMIT 500
