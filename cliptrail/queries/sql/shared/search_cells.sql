-- The search grid, and whether each cell is stored.
SELECT *, EXISTS (SELECT 1 FROM store_objects o WHERE starts_with(o.path, grid.path)) AS is_stored
FROM (SELECT keyword, region, search_date, page::INT AS page, keyword_pos,
             concat('live/search/', keyword, '/', region, '/keyword_search_', keyword, '_', region,
                    '_', page, '_', strftime(search_date, '%Y%m%d'), '.json') AS path
      FROM (SELECT keyword, min(keyword_pos) AS keyword_pos FROM search_keywords GROUP BY keyword),
           unnest(['VN', 'KR']) r(region),
           unnest([DATE '2025-01-07', DATE '2025-01-08']) d(search_date),
           range(5) p(page)) grid
