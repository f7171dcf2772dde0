-- Each record file with its day and its non-empty objects.
SELECT path, try_cast(regexp_extract(split_part(path, '/', 3), '^\d{4}-\d\d-\d\d$') AS DATE) AS scrape_date,
       try_cast(content AS JSON) AS doc,
       list_filter(if(json_type(doc) = 'ARRAY', doc -> '$[*]', [doc]),
                   lambda entry: len(json_keys(entry)) > 0) AS entries
FROM record_files
WHERE path LIKE '%.json' AND scrape_date IS NOT NULL
