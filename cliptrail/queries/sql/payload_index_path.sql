SELECT DISTINCT capture_id,
       images ->> '$[0].urlList[0]' AS first_image, images ->> '$[#-1].urlList[#-1]' AS last_image,
       rates ->> '$[1].gear' AS second_gear, rates ->> '$[#-1].bitrate' AS last_bitrate
FROM (SELECT capture_id, try_cast(data AS JSON) AS doc,
             doc -> '$.itemInfo.itemStruct.imagePost.images' AS images,
             doc -> '$.__DEFAULT_SCOPE__."webapp.video-detail".itemInfo.itemStruct.video.bitrateInfo' AS rates
      FROM captures)
