SELECT path, pos,
       CASE WHEN json_type(element, '$.aweme_id') = 'VARCHAR' THEN element ->> 'aweme_id' END AS aweme_id,
       CASE WHEN json_type(element, '$.share_url') = 'VARCHAR' THEN element ->> 'share_url' END AS share_url,
       CASE WHEN json_type(element, '$.play_count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(element ->> 'play_count' AS BIGINT) END AS play_count,
       NULL AS problem
FROM ${shared/search_elements}
WHERE json_type(element) = 'OBJECT'
UNION ALL
SELECT path, NULL, NULL, NULL, NULL, if(json_valid(content), 'not_records', 'bad_json')
FROM search_files
WHERE coalesce(json_type(try_cast(content AS JSON)), '') NOT IN ('OBJECT', 'ARRAY')
