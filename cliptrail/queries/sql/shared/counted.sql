-- The weekly tables with their week, counters and hashtags.
SELECT *, date_trunc('week', scrape_date)::DATE AS week,
       try_cast(regexp_extract(stats_playCount, '^[0-9]{1,15}$') AS BIGINT) AS play_count,
       try_cast(regexp_extract(stats_diggCount, '^[0-9]{1,15}$') AS BIGINT) AS like_count,
       try_cast(regexp_extract(stats_commentCount, '^[0-9]{1,15}$') AS BIGINT) AS comment_count,
       try_cast(regexp_extract(stats_shareCount, '^[0-9]{1,15}$') AS BIGINT) AS share_count,
       try_cast(regexp_extract(author_followerCount, '^[0-9]{1,15}$') AS BIGINT) AS follower_count,
       regexp_extract_all(coalesce("desc", ''), '#([^#\t-\r\x1c-\x1f\x85\pZ]+)', 1) AS split,
       regexp_extract_all(coalesce("desc", ''), '#([^\t-\r\x1c-\x1f\x85\pZ]+)', 1) AS greedy
FROM post_snapshots
