-- The elements of each search file's array, or the file's one object, with their places.
SELECT path, generate_subscripts(elements, 1)::INT - 1 AS pos, unnest(elements) AS element
FROM (SELECT path, try_cast(content AS JSON) AS doc,
             CASE json_type(doc) WHEN 'OBJECT' THEN [doc] WHEN 'ARRAY' THEN doc -> '$[*]' END AS elements
      FROM search_files)
