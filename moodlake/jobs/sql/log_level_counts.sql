WITH l AS (SELECT DISTINCT ON (path, line_no) * FROM collector_logs)
SELECT split_part(path, '/', 2) AS host,
       TRY_CAST(regexp_extract(regexp_extract(path, '[^/]*$'), '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS day,
       coalesce(nullif(regexp_extract(line, '^\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\] \[([A-Za-z]+)\]', 1), ''), 'other') AS level,
       count(*) AS lines
FROM l WHERE trim(line, E' \t\n\r\x0b\x0c') <> ''
GROUP BY 1, 2, 3
