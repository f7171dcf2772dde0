SELECT DISTINCT share_url,
       nullif(regexp_extract(share_url, '/(video|photo)/(\p{Nd}+)', 1), '') AS kind,
       nullif(regexp_extract(share_url, '/(video|photo)/(\p{Nd}+)', 2), '') AS content_id,
       nullif(regexp_extract(share_url, '/(\p{Nd}+)\n?$', 1), '') AS post_id,
       kind IS NOT NULL AND post_id IS NOT NULL AS fetchable
FROM job_config
WHERE share_url IS NOT NULL
