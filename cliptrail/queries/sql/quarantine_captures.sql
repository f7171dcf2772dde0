WITH payloads AS ${shared/latest_captures}
SELECT scrape_date, post_id, capture_id, share_url, reason, field
FROM ${shared/flat_items}
WHERE reason IS NOT NULL
