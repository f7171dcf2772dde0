SELECT scrape_date, post_id, share_url,
       detail ->> 'statusCode' AS status_code, detail ->> 'statusMsg' AS status_msg
FROM (SELECT *, doc -> '$.__DEFAULT_SCOPE__."webapp.video-detail"' AS detail
      FROM ${shared/latest_captures})
WHERE list_sort(json_keys(detail)) = ['statusCode', 'statusMsg']
  AND (detail -> 'statusCode')::VARCHAR NOT IN ('0', '0.0', 'false')
