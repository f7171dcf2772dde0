SELECT scrape_date, count(*) AS total, count(*) FILTER (doc IS NULL) AS unreadable,
       count(*) FILTER (json_exists(
           doc, '$.__DEFAULT_SCOPE__."webapp.video-detail".itemInfo.itemStruct.serverABVersions'
       )) AS gated,
       count(u.post_id) AS unavailable, total - unreadable - gated - unavailable AS other
FROM ${shared/latest_captures} LEFT JOIN ${unavailable_posts} u USING (scrape_date, post_id)
GROUP BY scrape_date
