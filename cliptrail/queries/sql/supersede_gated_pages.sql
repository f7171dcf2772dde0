WITH latest AS (
    FROM post_pages JOIN ${extract_page_state} USING (fetch_id)
    QUALIFY row_number() OVER (PARTITION BY scrape_date, share_url, pass_no, signed_in
                               ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT scrape_date, share_url, pass_no, a.gated AS was_gated,
       if(a.gated, b.fetch_id, a.fetch_id) AS fetch_id,
       if(a.gated, coalesce(b.outcome, 'no_retake'), a.outcome) AS outcome,
       if(a.gated, b.state, a.state) AS state
FROM (FROM latest WHERE NOT signed_in) a
LEFT JOIN (FROM latest WHERE signed_in) b USING (scrape_date, share_url, pass_no)
