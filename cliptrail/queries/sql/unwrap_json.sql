SELECT path, wrapped,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE coalesce(lower(type), 'invalid') END AS kind,
       (CASE type WHEN 'ARRAY' THEN json_array_length(doc)
                  WHEN 'OBJECT' THEN list_unique(json_keys(doc)) END)::INT AS elements,
       CASE WHEN doc IS NOT NULL THEN candidate END AS document
FROM (SELECT path, coalesce(json_type(try_cast(content AS JSON)) = 'VARCHAR', false) AS wrapped,
             if(wrapped, try_cast(content AS JSON) ->> '$', content) AS candidate,
             try_cast(candidate AS JSON) AS doc, json_type(doc) AS type
      FROM search_files)
