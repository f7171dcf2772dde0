SELECT path, scrape_date, parts[4][:-6] AS post_id,
       CASE WHEN octet_length(content) = 0
                 OR json(doc)::VARCHAR IN ('null', 'false', '0', '0.0', '""', '[]', '{}') THEN 'empty'
            WHEN doc IS NULL THEN 'unreadable'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object' ELSE 'ok' END AS status,
       CASE WHEN json_type(doc, '$.share_url') = 'VARCHAR' THEN doc ->> 'share_url' END AS share_url,
       coalesce(json_type(doc, '$.data') <> 'NULL', false) AS has_data
FROM (SELECT *, string_split(path, '/') AS parts, try_cast(try(decode(content)) AS JSON) AS doc,
             try_cast(regexp_extract(parts[3], '^\d{4}-\d\d-\d\d$') AS DATE) AS scrape_date
      FROM capture_files)
WHERE len(parts) = 4 AND path LIKE '%.json' AND scrape_date IS NOT NULL
