WITH payloads AS (
    SELECT scrape_date, post_id, share_url, doc FROM ${shared/latest_captures}
    UNION ALL
    SELECT scrape_date, post_id, share_url, data::JSON FROM ${shared/new_captures}),
lookup AS (SELECT *, job_date AS day FROM ${config_last_wins})
SELECT DISTINCT * EXCLUDE (scrape_date, post_id)
FROM ${shared/records}
WHERE scrape_date = DATE '2025-01-08'
