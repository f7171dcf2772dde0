WITH counted AS (
    FROM api_responses JOIN ${classify_responses} USING (response_id)
    WHERE attempt BETWEEN 1 AND 3
    QUALIFY row_number() OVER (PARTITION BY scrape_date, share_url, pass_no, attempt
                               ORDER BY fetched_at DESC, response_id DESC) = 1),
made AS (
    FROM counted
    QUALIFY attempt <= min(if(action = 'stop', attempt, 3))
                       OVER (PARTITION BY scrape_date, share_url, pass_no)),
settled AS (
    SELECT scrape_date, share_url, pass_no,
           coalesce(any_value(response_class) FILTER (action = 'stop'), 'exhausted') AS outcome,
           any_value(response_id) FILTER (action = 'stop') AS response_id,
           count(attempt)::INT AS tries, coalesce(sum(wait_seconds), 0) AS wait_seconds,
           any_value(body) FILTER (response_class = 'ok') AS body
    FROM (SELECT DISTINCT scrape_date, share_url, pass_no FROM api_responses)
    LEFT JOIN made USING (scrape_date, share_url, pass_no)
    GROUP BY ALL)
SELECT * EXCLUDE (body),
       json(coalesce(body, 'null'))::VARCHAR
           NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}') AS has_payload,
       CASE WHEN has_payload THEN body END AS payload
FROM settled
