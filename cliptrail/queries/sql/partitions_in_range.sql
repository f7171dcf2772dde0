SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY folder_path)::INT - 1 AS pos
FROM (SELECT DISTINCT array_to_string(parts[:3], '/') || '/' AS prefix,
             array_to_string(parts[:4], '/') || '/' AS folder_path,
             regexp_extract(parts[4], '\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}') AS folder_date
      FROM (SELECT string_split(path, '/') AS parts FROM store_objects)
      WHERE len(parts) > 4 AND parts[4][:7] >= '2023-10')
WHERE folder_date BETWEEN '2023-01-01' AND '2024-12-31'
