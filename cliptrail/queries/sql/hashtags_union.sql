SELECT scrape_date, share_url, coalesce(array_to_string(kept, ' '), '') AS tags, len(kept)::INT AS tag_count
FROM (SELECT *, list_sort(list_filter(
                    list_distinct(greedy || regexp_extract_all(coalesce("desc", ''), '#([\pL\pN_]+)', 1)),
                    lambda tag: tag NOT LIKE '%#%#%')) AS kept
      FROM ${shared/counted})
