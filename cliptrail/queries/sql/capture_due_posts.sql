SELECT DISTINCT u.job_date, u.share_url, r.kind, r.post_id,
       CASE WHEN u.state = 'processed' THEN 'stored' WHEN NOT r.fetchable THEN 'invalid'
            WHEN n.pass_no IS NULL THEN 'failed' ELSE 'captured' END AS state,
       n.pass_no, n.share_url AS captured_url
FROM ${split_pending_urls} u
JOIN ${route_urls} r USING (share_url)
LEFT JOIN ${shared/new_captures} n
       ON n.scrape_date = u.job_date AND n.post_id = if(r.fetchable, r.post_id, NULL)
