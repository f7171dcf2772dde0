SELECT scrape_date, count(*) AS rows_before, count(*) FILTER (createTime_web = 'None') AS deleted,
       rows_before - deleted AS rows_after,
       count(DISTINCT share_url) FILTER (createTime_web IS DISTINCT FROM 'None') AS posts_after
FROM post_snapshots
GROUP BY scrape_date
