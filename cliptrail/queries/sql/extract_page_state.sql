WITH scripts AS (
    SELECT fetch_id, html,
           list_filter(
               regexp_extract_all(html, '(?is)<!--.*?-->|<script\b[^>]*>.*?</script\s*>'),
               lambda element: regexp_matches(element, '^<(?i:script)[^>]*\s(?i:id)\s*=\s*["'']?'
                                              || '__UNIVERSAL_DATA_FOR_REHYDRATION__["''\s>]')
           )[1] AS element,
           regexp_extract(element, '(?s)^[^>]*>\s*(.*?)\s*</[^<]*$', 1) AS content,
           try_cast(content AS JSON) AS doc
    FROM post_pages)
SELECT fetch_id,
       CASE WHEN coalesce(html, '') = '' THEN 'empty'
            WHEN contains(html, 'Security Check') THEN 'blocked'
            WHEN element IS NULL THEN 'no_state'
            WHEN doc IS NULL THEN 'bad_json'
            WHEN json(doc)::VARCHAR IN ('null', 'false', '0', '0.0', '""', '[]', '{}') THEN 'empty_state'
            ELSE 'ok' END AS outcome,
       CASE WHEN outcome = 'ok' THEN content END AS state,
       outcome = 'ok' AND json_exists(
           doc, '$.__DEFAULT_SCOPE__."webapp.video-detail".itemInfo.itemStruct.serverABVersions'
       ) AS gated
FROM scripts
