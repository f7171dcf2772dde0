SELECT job_date, pos, share_url, (pos % 8)::INT AS worker, pos // 40 AS batch
FROM (SELECT job_date, share_url,
             row_number() OVER (PARTITION BY job_date ORDER BY region NULLS FIRST,
                                first_seen_date DESC NULLS LAST, share_url) - 1 AS pos
      FROM job_config
      SEMI JOIN (FROM ${split_pending_urls} WHERE state = 'pending') USING (job_date, share_url))
