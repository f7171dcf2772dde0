SELECT 'archive/' || path AS name,
       CASE regexp_extract(lower(path), '\.[a-z]+$')
           WHEN '.json' THEN 'application/json' WHEN '.parquet' THEN 'application/octet-stream'
           WHEN '.html' THEN 'text/html' WHEN '.txt' THEN 'text/plain'
           WHEN '.jpg' THEN 'image/jpeg' WHEN '.jpeg' THEN 'image/jpeg' END AS content_type,
       octet_length(content) AS length, sha256(content) AS sha256
FROM capture_files
