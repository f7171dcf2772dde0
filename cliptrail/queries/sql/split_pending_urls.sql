SELECT job_date, share_url, post_id,
       CASE WHEN EXISTS (SELECT 1 FROM captures c
                         WHERE c.scrape_date = job_date AND c.post_id = r.post_id)
            THEN 'processed' ELSE 'pending' END AS state
FROM job_config JOIN ${route_urls} r USING (share_url)
WHERE job_date IS NOT NULL
