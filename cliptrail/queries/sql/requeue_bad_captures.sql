SELECT DISTINCT job_date, due.share_url, due.post_id, capture_id,
       if(doc IS NULL, 'unreadable', 'gated') AS reason
FROM ${split_pending_urls} due
JOIN ${shared/latest_captures} c ON c.scrape_date = job_date AND c.post_id = due.post_id
WHERE doc IS NULL OR json_exists(
    doc, '$.__DEFAULT_SCOPE__."webapp.video-detail".itemInfo.itemStruct.serverABVersions')
