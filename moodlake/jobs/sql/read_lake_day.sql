SELECT DISTINCT ON (path, line_no) path, line_no, line
FROM event_lines
WHERE regexp_matches(path, '(?:^|/)2024/03/10/(?:\d{2}/)?[^/]+$')
