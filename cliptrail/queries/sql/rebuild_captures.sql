FROM ${shared/answered_requests}
QUALIFY row_number() OVER (PARTITION BY scrape_date, post_id ORDER BY pass_no, share_url DESC) = 1
