WITH found AS (
    SELECT scrape_date, item, count(*) OVER (PARTITION BY scrape_date) AS day_items
    FROM (SELECT scrape_date,
                 doc -> '$.__DEFAULT_SCOPE__."webapp.video-detail".itemInfo.itemStruct' AS video,
                 if(len(json_keys(video)) > 0, video, doc -> '$.itemInfo.itemStruct') AS item
          FROM ${shared/latest_captures})
    WHERE len(json_keys(item)) > 0),
census AS (
    SELECT scrape_date, e.key AS item_key,
           CASE WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN e.type = 'VARCHAR' THEN 'string' ELSE lower(e.type) END AS value_type,
           count(*) AS items, count(*) / any_value(day_items) AS share
    FROM found, json_each(item) e
    GROUP BY ALL)
SELECT *, min(scrape_date) OVER same AS first_date, max(scrape_date) OVER same AS last_date
FROM census
WINDOW same AS (PARTITION BY item_key, value_type)
