SELECT capture_id, if(COLUMNS(* EXCLUDE (capture_id)) IS NULL, 'missing', COLUMNS(* EXCLUDE (capture_id)) ->> '$') AS "\0"
FROM (SELECT DISTINCT capture_id,
             detail -> '$.statusCode' AS status_code,
             detail -> '$.itemInfo.itemStruct.desc' AS video_desc,
             detail -> '$.itemInfo.itemStruct.author.uniqueId' AS video_handle,
             doc -> '$.itemInfo.itemStruct.statsV2.playCount' AS photo_plays
      FROM (SELECT capture_id, try_cast(data AS JSON) AS doc,
                   doc -> '$.__DEFAULT_SCOPE__."webapp.video-detail"' AS detail
            FROM captures))
