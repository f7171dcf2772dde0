-- The records of the fit rows of `payloads`, enriched from a relation `lookup`.
SELECT f.scrape_date, f.post_id,
       strftime(date_trunc('week', f.scrape_date), '%Y-%m-%d') AS period_web, f.share_url,
       l.aweme_id, l.job_date, l.period, l.region, l.first_seen_date, l.create_time,
       l.rescrape_3d, l.rescrape_7d, f.createTime_web, f."desc", f.is_ads,
       COLUMNS('^(video|author|music|stats)_')
FROM ${shared/flat_items} f
LEFT JOIN lookup l ON l.day = f.scrape_date AND l.share_url = f.share_url
WHERE f.reason IS NULL
