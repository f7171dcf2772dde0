WITH posts AS ${shared/counted},
early AS (SELECT share_url, max(COLUMNS('_count$')) FROM posts WHERE rescrape_3d = 1 GROUP BY ALL),
late AS (SELECT share_url, max(COLUMNS('_count$')) FROM posts WHERE rescrape_7d = 1 GROUP BY ALL)
SELECT share_url, early.play_count AS plays_3d, late.play_count AS plays_7d,
       plays_7d - plays_3d AS play_gain, late.like_count - early.like_count AS like_gain,
       late.comment_count - early.comment_count AS comment_gain,
       late.share_count - early.share_count AS share_gain, plays_7d / nullif(plays_3d, 0) AS growth,
       coalesce(play_gain < 0 OR like_gain < 0 OR comment_gain < 0 OR share_gain < 0, false) AS fell
FROM early JOIN late USING (share_url)
