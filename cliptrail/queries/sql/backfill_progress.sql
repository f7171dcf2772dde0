SELECT region, search_date, count(*) * 5 AS cells, sum(pages)::BIGINT AS stored,
       least(5, cells - stored) AS taken, stored + taken AS done, cells - done AS remaining,
       count(*) FILTER (pages = 5) AS keywords_complete, count(*) FILTER (pages = 0) AS keywords_untouched
FROM (SELECT region, search_date, keyword, count(*) FILTER (is_stored) AS pages
      FROM ${shared/search_cells}
      GROUP BY ALL)
GROUP BY region, search_date
