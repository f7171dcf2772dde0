SELECT DISTINCT scrape_date, strftime(date_trunc('week', scrape_date), '%Y%m%d') AS week_table,
       r ->> 'period_web' AS period_web, r ->> 'share_url' AS share_url, r ->> 'aweme_id' AS aweme_id,
       try_cast(regexp_extract(r ->> 'job_date', '^\d{4}-\d\d?-\d\d?$') AS DATE) AS job_date,
       r ->> 'period' AS period, r ->> 'region' AS region,
       try_cast(regexp_extract(r ->> 'first_seen_date', '^\d{4}-\d\d?-\d\d?$') AS DATE) AS first_seen_date,
       try_cast(regexp_extract(r ->> 'create_time', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?$')
                AS TIMESTAMP) AS create_time,
       try_cast(regexp_extract(r ->> 'rescrape_3d', '^[+-]?\d+$') AS TINYINT) AS rescrape_3d,
       try_cast(regexp_extract(r ->> 'rescrape_7d', '^[+-]?\d+$') AS TINYINT) AS rescrape_7d,
       r ->> 'createTime_web' AS createTime_web, r ->> 'desc' AS "desc",
       CASE WHEN json_type(r, '$.is_ads') = 'BOOLEAN' THEN (r ->> 'is_ads') = 'true' END AS is_ads,
       r ->> 'video_cover' AS video_cover, r ->> 'video_originCover' AS video_originCover,
       r ->> 'author_id' AS author_id, r ->> 'author_verified' AS author_verified,
       r ->> 'author_uniqueId' AS author_uniqueId, r ->> 'author_nickname' AS author_nickname,
       r ->> 'author_followerCount' AS author_followerCount,
       r ->> 'author_followingCount' AS author_followingCount,
       r ->> 'author_heart' AS author_heart, r ->> 'author_heartCount' AS author_heartCount,
       r ->> 'author_videoCount' AS author_videoCount, r ->> 'author_diggCount' AS author_diggCount,
       r ->> 'author_friendCount' AS author_friendCount,
       r ->> 'music_id' AS music_id, r ->> 'music_title' AS music_title,
       r ->> 'music_playUrl' AS music_playUrl, r ->> 'music_authorName' AS music_authorName,
       r ->> 'stats_diggCount' AS stats_diggCount, r ->> 'stats_shareCount' AS stats_shareCount,
       r ->> 'stats_commentCount' AS stats_commentCount, r ->> 'stats_playCount' AS stats_playCount,
       r ->> 'stats_collectCount' AS stats_collectCount,
       r ->> 'stats_repostCount' AS stats_repostCount
FROM (SELECT scrape_date, unnest(entries) AS r FROM ${shared/record_entries})
