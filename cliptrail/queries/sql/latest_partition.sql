SELECT array_to_string(parts[:3], '/') || '/' AS prefix, count(*) AS objects,
       max(parts[-2]) FILTER (
           try_cast(regexp_extract(parts[-2], '^\d{4}-\d\d?-\d\d?$') AS DATE) IS NOT NULL
       ) AS latest_folder
FROM (SELECT string_split(path, '/') AS parts FROM store_objects)
WHERE len(parts) > 3
GROUP BY ALL
