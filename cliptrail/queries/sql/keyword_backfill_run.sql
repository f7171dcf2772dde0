WITH cells AS (FROM ${shared/search_cells} WHERE region = 'VN' AND search_date = DATE '2025-01-08'),
chosen AS (FROM cells WHERE NOT is_stored ORDER BY keyword_pos, page LIMIT 5)
SELECT row_number() OVER (ORDER BY keyword_pos, page)::INT - 1 AS pos, keyword_pos, keyword, page, path,
       (SELECT count(*) FROM cells WHERE is_stored) + count(*) OVER () AS done,
       (SELECT count(*) FROM cells WHERE NOT is_stored) - count(*) OVER () AS remaining
FROM chosen
