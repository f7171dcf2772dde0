SELECT time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start, count(*) AS tries,
       count(*) FILTER (response_class = 'ok') AS ok,
       count(*) FILTER (response_class = 'rate_limited') AS rate_limited,
       count(*) FILTER (response_class = 'auth_error') AS auth_errors,
       count(*) FILTER (response_class = 'network_error') AS network_errors,
       tries - ok - rate_limited - auth_errors - network_errors AS other,
       sum(wait_seconds) AS wait_seconds
FROM (SELECT DISTINCT response_id, fetched_at FROM api_responses)
JOIN ${classify_responses} USING (response_id)
GROUP BY window_start
