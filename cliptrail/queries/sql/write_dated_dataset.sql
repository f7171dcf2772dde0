SELECT unnest(['json', 'parquet']) AS format, *
FROM (SELECT scrape_date::VARCHAR AS folder, count(*) AS row_count, count(DISTINCT share_url) AS posts,
             count(*) - count("desc") AS null_captions,
             coalesce(sum(strlen("desc")), 0)::BIGINT AS caption_bytes, max(create_time) AS last_created
      FROM post_snapshots
      GROUP BY ALL)
