WITH elements AS (SELECT *, regexp_extract(path, '^[^/]*/[^/]*/') AS prefix FROM ${shared/search_elements}),
prefixes AS (
    SELECT regexp_extract(path, '^[^/]*/[^/]*/') AS prefix, count(*) AS files,
           min(path) FILTER (
               coalesce(json_type(try_cast(content AS JSON)), '') NOT IN ('OBJECT', 'ARRAY')
               OR path IN (SELECT path FROM elements WHERE json_type(element) <> 'OBJECT')) AS bad
    FROM search_files
    GROUP BY prefix
    HAVING prefix <> ''),
sizes AS (SELECT prefix, count(*) AS n FROM elements GROUP BY prefix),
keys AS (
    SELECT prefix, list_sort(list(DISTINCT e.key)) AS names, count(*) FILTER (e.type <> 'NULL') AS filled
    FROM elements, json_each(element) e
    GROUP BY prefix)
SELECT prefix, files, bad IS NULL AS ok, bad AS first_bad_path,
       CASE WHEN ok THEN coalesce(n, 0) END AS records,
       CASE WHEN ok THEN coalesce(array_to_string(names, ','), '') END AS column_names,
       CASE WHEN ok THEN coalesce(n * len(names) - filled, 0) END AS null_cells
FROM prefixes LEFT JOIN sizes USING (prefix) LEFT JOIN keys USING (prefix)
