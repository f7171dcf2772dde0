-- The capture that the recorded requests give each due post that was not stored.
FROM ${shared/answered_requests}
SEMI JOIN (SELECT job_date AS scrape_date, share_url FROM job_config) USING (scrape_date, share_url)
ANTI JOIN captures USING (scrape_date, post_id)
WHERE pass_no BETWEEN 1 AND 20
QUALIFY row_number() OVER (PARTITION BY scrape_date, post_id ORDER BY pass_no, share_url DESC) = 1
