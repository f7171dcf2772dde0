SELECT job_date, count(*) AS urls, count(first_stored) AS processed, urls - processed AS pending,
       max(first_stored) AS last_progress_at
FROM (SELECT DISTINCT * FROM ${split_pending_urls})
LEFT JOIN (SELECT scrape_date AS job_date, post_id, min(stored_at) AS first_stored FROM captures GROUP BY ALL)
     USING (job_date, post_id)
GROUP BY job_date
