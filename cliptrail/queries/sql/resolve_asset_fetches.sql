WITH counted AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, try_id) AS place
    FROM asset_fetches
    QUALIFY place <= 5)
SELECT url,
       CASE WHEN body IS NULL THEN 'network_error'
            WHEN contains(hex(body), hex('Bad URL timestamp')) THEN 'bad_timestamp'
            WHEN contains(hex(body), hex('URL signature expired')) THEN 'signature_expired'
            WHEN contains(hex(body), hex('Access Denied')) THEN 'access_denied'
            ELSE 'ok' END AS outcome,
       place::INT AS tries,
       CASE WHEN outcome = 'ok' THEN octet_length(body) END AS length,
       CASE WHEN outcome = 'ok' THEN sha256(body) END AS sha256
FROM counted
QUALIFY row_number() OVER (PARTITION BY url ORDER BY if(body IS NULL, 100 - place, place)) = 1
