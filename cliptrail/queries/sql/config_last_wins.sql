SELECT * EXCLUDE (url) REPLACE (url AS share_url),
       count(*) OVER (PARTITION BY job_date, url) AS candidates
FROM (SELECT *, regexp_replace(
                 share_url, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS url
      FROM job_config
      WHERE job_date IS NOT NULL AND share_url <> '') c
QUALIFY candidates = row_number() OVER (
    PARTITION BY job_date, url
    ORDER BY region NULLS FIRST, first_seen_date DESC NULLS LAST, c.share_url, period NULLS FIRST,
             aweme_id NULLS FIRST, create_time NULLS FIRST, rescrape_3d NULLS FIRST,
             rescrape_7d NULLS FIRST)
