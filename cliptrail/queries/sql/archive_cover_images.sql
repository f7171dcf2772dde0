SELECT url, first_date, posts, coalesce(f.outcome, 'not_fetched') AS outcome, length, sha256,
       CASE WHEN f.outcome = 'ok' THEN 'image/jpeg' END AS content_type,
       CASE WHEN f.outcome = 'ok' THEN concat('covers/', first_date, '/', sha256(url), '.jpg') END AS name
FROM (SELECT url, min(scrape_date) AS first_date, count(DISTINCT share_url) AS posts
      FROM (SELECT *, unnest([video_cover, video_originCover]) AS url FROM post_snapshots)
      WHERE url IS NOT NULL
      GROUP BY url)
LEFT JOIN ${resolve_asset_fetches} f USING (url)
