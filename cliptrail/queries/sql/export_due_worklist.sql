SELECT pos, CASE WHEN share_url IS NOT NULL THEN count(share_url) OVER (ORDER BY pos) - 1 END AS url_pos,
       * EXCLUDE (pos)
FROM (SELECT *, row_number() OVER (
                    ORDER BY region NULLS FIRST, first_seen_date DESC NULLS LAST,
                             share_url NULLS FIRST, period NULLS FIRST, aweme_id NULLS FIRST,
                             create_time NULLS FIRST, rescrape_3d NULLS FIRST,
                             rescrape_7d NULLS FIRST) - 1 AS pos
      FROM job_config
      WHERE job_date = DATE '2025-01-08')
