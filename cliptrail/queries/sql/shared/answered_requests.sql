-- The recorded requests that gave a payload of the kind that their URL asks for.
SELECT scrape_date, regexp_extract(share_url, '/(\p{Nd}+)\n?$', 1) AS post_id,
       share_url, kind, pass_no, data
FROM (SELECT scrape_date, share_url, pass_no, 'video' AS kind, state AS data
      FROM ${supersede_gated_pages} WHERE outcome = 'ok'
      UNION ALL
      SELECT scrape_date, share_url, pass_no, 'photo', payload
      FROM ${resolve_attempts} WHERE has_payload)
WHERE post_id <> '' AND kind = regexp_extract(share_url, '/(video|photo)/\p{Nd}', 1)
