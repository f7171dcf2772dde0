SELECT DISTINCT response_id,
       CASE WHEN error IS NOT NULL OR status IS NULL THEN 'network_error'
            WHEN status = 200 AND text = '' THEN 'empty'
            WHEN status = 200 AND (text ^@ '<!DOCTYPE html>' OR text ^@ '<html') THEN 'html'
            WHEN status = 200 THEN if(json_valid(body), 'ok', 'bad_json')
            WHEN status IN (429, 503) THEN 'rate_limited'
            WHEN status IN (401, 403) THEN 'auth_error'
            ELSE 'unexpected' END AS response_class,
       if(response_class IN ('ok', 'auth_error'), 'stop', 'retry') AS action,
       (CASE response_class WHEN 'network_error' THEN 1.5 * attempt
                            WHEN 'rate_limited' THEN 2 * attempt
                            WHEN 'html' THEN 2 WHEN 'ok' THEN 0 WHEN 'auth_error' THEN 0
                            ELSE 1 END)::DOUBLE AS wait_seconds
FROM (SELECT *, regexp_replace(coalesce(body, ''), '^[\t-\r\x85\pZ]+', '') AS text FROM api_responses)
