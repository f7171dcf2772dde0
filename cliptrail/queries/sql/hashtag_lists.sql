SELECT scrape_date, share_url, coalesce(array_to_string(split, ' '), '') AS split_tags,
       coalesce(array_to_string(greedy, ' '), '') AS greedy_tags
FROM ${shared/counted}
