SELECT path, row_number() OVER (ORDER BY path) - 1 AS pos, string_split(path, '/')[-1] AS name,
       name = '' AS is_marker,
       nullif(regexp_extract(path, '\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}'), '') AS name_date,
       length, modified_at
FROM store_objects
WHERE starts_with(path, 'live/export')
