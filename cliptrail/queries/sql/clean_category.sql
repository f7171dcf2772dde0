SELECT keyword_pos, category,
       replace(regexp_replace(category, '[^\pL\pN_\t-\r\x1c-\x1f\x85\pZ]', '_', 'g'), ' ', '') AS cleaned
FROM search_keywords
