-- The last write of each day and post, with `doc` set where its data is valid JSON.
SELECT *, try_cast(data AS JSON) AS doc
FROM captures
QUALIFY row_number() OVER (PARTITION BY scrape_date, post_id
                           ORDER BY stored_at DESC, capture_id DESC) = 1
