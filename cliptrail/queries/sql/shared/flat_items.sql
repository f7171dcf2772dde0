-- The item columns, `reason` and `field` for a relation `payloads` that has a JSON column `doc`.
SELECT * EXCLUDE (doc, video_item, item),
       list_filter(['video', 'author', 'authorStatsV2', 'music', 'statsV2'],
                   lambda name: json_type(item -> name) <> 'OBJECT'
                       AND (item -> name)::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]')
       )[1] AS field,
       CASE WHEN doc IS NULL THEN 'unreadable'
            WHEN json_type(item) <> 'OBJECT' THEN 'bad_item'
            WHEN field IS NOT NULL THEN 'bad_field' END AS reason,
       coalesce(item ->> 'createTime', 'None') AS createTime_web,
       item ->> 'desc' AS "desc",
       CASE WHEN json_type(item, '$.isAd') = 'BOOLEAN' THEN (item ->> 'isAd') = 'true' END AS is_ads,
       item ->> '$.video.cover' AS video_cover,
       item ->> '$.video.originCover' AS video_originCover,
       item ->> '$.author.id' AS author_id,
       item ->> '$.author.verified' AS author_verified,
       item ->> '$.author.uniqueId' AS author_uniqueId,
       item ->> '$.author.nickname' AS author_nickname,
       item ->> '$.authorStatsV2.followerCount' AS author_followerCount,
       item ->> '$.authorStatsV2.followingCount' AS author_followingCount,
       item ->> '$.authorStatsV2.heart' AS author_heart,
       item ->> '$.authorStatsV2.heartCount' AS author_heartCount,
       item ->> '$.authorStatsV2.videoCount' AS author_videoCount,
       item ->> '$.authorStatsV2.diggCount' AS author_diggCount,
       item ->> '$.authorStatsV2.friendCount' AS author_friendCount,
       item ->> '$.music.id' AS music_id,
       item ->> '$.music.title' AS music_title,
       item ->> '$.music.playUrl' AS music_playUrl,
       item ->> '$.music.authorName' AS music_authorName,
       item ->> '$.statsV2.diggCount' AS stats_diggCount,
       item ->> '$.statsV2.shareCount' AS stats_shareCount,
       item ->> '$.statsV2.commentCount' AS stats_commentCount,
       item ->> '$.statsV2.playCount' AS stats_playCount,
       item ->> '$.statsV2.collectCount' AS stats_collectCount,
       item ->> '$.statsV2.repostCount' AS stats_repostCount
FROM (SELECT *,
             doc -> '$.__DEFAULT_SCOPE__."webapp.video-detail".itemInfo.itemStruct' AS video_item,
             CASE WHEN video_item::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}')
                  THEN video_item ELSE doc -> '$.itemInfo.itemStruct' END AS item
      FROM payloads)
