SELECT scrape_date, path, len(entries) AS records,
       len(list_filter(elements, lambda entry: json(entry)::VARCHAR = '{}')) AS empty_records,
       CASE WHEN doc IS NULL THEN 'bad_json'
            WHEN json_type(doc) NOT IN ('OBJECT', 'ARRAY') THEN 'not_records'
            WHEN len(elements) = 0 THEN 'empty_list'
            WHEN empty_records > 0 THEN 'empty_record'
            WHEN records < len(elements) THEN 'not_object' END AS problem
FROM (SELECT *, if(json_type(doc) = 'ARRAY', doc -> '$[*]', [doc]) AS elements
      FROM ${shared/record_entries})
WHERE problem IS NOT NULL
