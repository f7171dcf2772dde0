SELECT path, pos, doc IS NOT NULL AS valid, json_normalize(doc)::VARCHAR AS images
FROM (SELECT *, try_cast(coalesce(element ->> 'images', 'null') AS JSON) AS doc
      FROM ${shared/search_elements})
WHERE json_type(element) = 'OBJECT'
