SELECT prefix, count(*) OVER (PARTITION BY prefix) AS objects, path, json_valid(f.content) AS valid,
       CASE WHEN valid THEN f.content END AS content
FROM (SELECT *, regexp_extract(path, '^[^/]*/[^/]*/') AS prefix FROM search_files) f
WHERE prefix <> ''
QUALIFY path = max(path) OVER (PARTITION BY prefix)
