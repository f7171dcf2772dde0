SELECT scrape_date, strftime(date_trunc('week', scrape_date), '%Y%m%d') AS week_table, reloaded,
       count(*) AS row_count, count(DISTINCT share_url) AS posts,
       count(*) FILTER (job_date IS NULL) AS unmatched,
       count(*) FILTER (createTime_web = 'None') AS without_item,
       coalesce(sum(try_cast(regexp_extract(stats_playCount, '^[0-9]{1,15}$') AS BIGINT)), 0)::BIGINT AS plays
FROM ${shared/backfilled}
GROUP BY ALL
