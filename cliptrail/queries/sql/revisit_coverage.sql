SELECT period, region, rescrape_3d, rescrape_7d, count(*) AS due, count(has_plays) AS recorded,
       count(*) FILTER (has_plays) AS measured, measured / due AS coverage
FROM ${config_last_wins}
LEFT JOIN (SELECT scrape_date AS job_date, share_url,
                  bool_or(regexp_full_match(coalesce(stats_playCount, ''), '[0-9]{1,15}')) AS has_plays
           FROM ${transform_captures}
           GROUP BY scrape_date, share_url) USING (job_date, share_url)
GROUP BY period, region, rescrape_3d, rescrape_7d
