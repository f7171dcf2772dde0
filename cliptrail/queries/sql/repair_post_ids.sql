WITH audited AS (
    SELECT *, nullif(regexp_extract(share_url, '/(\p{Nd}+)\n?$', 1), '') AS post_id,
           CASE WHEN share_url IS NULL THEN 'null_url'
                WHEN aweme_id IS NULL AND NOT contains(share_url, 'None') THEN 'null_id'
                WHEN NOT contains(share_url, aweme_id) THEN 'mismatch' END AS reason
    FROM ${shared/backfilled})
SELECT scrape_date, share_url, reason, aweme_id AS old_id,
       CASE WHEN reason = 'null_url' THEN 'deleted' WHEN post_id IS NULL THEN 'left'
            ELSE 'updated' END AS action,
       CASE action WHEN 'updated' THEN post_id WHEN 'left' THEN aweme_id END AS new_id
FROM audited
WHERE reason IS NOT NULL
