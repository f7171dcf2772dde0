SELECT scrape_date, strftime(date_trunc('week', scrape_date), '%Y%m%d') AS week_table,
       count(*) AS files, count(*) FILTER (len(entries) = 0) AS skipped_files,
       sum(len(entries))::BIGINT AS records, coalesce(any_value(loaded), 0) AS loaded
FROM ${shared/record_entries}
LEFT JOIN (SELECT scrape_date, count(*) AS loaded FROM ${load_weekly_table} GROUP BY ALL)
     USING (scrape_date)
GROUP BY scrape_date
