SELECT scrape_date, share_url, aweme_id,
       CASE WHEN share_url IS NULL THEN 'null_url'
            WHEN aweme_id IS NULL AND NOT contains(share_url, 'None') THEN 'null_id'
            WHEN NOT contains(share_url, aweme_id) THEN 'mismatch' END AS reason
FROM post_snapshots
WHERE reason IS NOT NULL
