WITH visits AS (
    SELECT share_url, scrape_date, bool_or(is_new) AS any_new, bool_and(is_new) AS all_new,
           max(try_cast(regexp_extract(stats_playCount, '^[0-9]{1,15}$') AS BIGINT)) AS p,
           max(try_cast(regexp_extract(stats_diggCount, '^[0-9]{1,15}$') AS BIGINT)) AS l
    FROM (SELECT *, false AS is_new FROM post_snapshots
          UNION ALL BY NAME
          SELECT *, true AS is_new FROM ${transform_captures})
    WHERE share_url IS NOT NULL
    GROUP BY ALL)
SELECT share_url,
       CASE WHEN bool_and(all_new) THEN 'inserted' WHEN bool_or(any_new) THEN 'updated'
            ELSE 'kept' END AS action,
       min(scrape_date) AS first_date, max(scrape_date) AS last_date, count(*) AS visits,
       max(scrape_date) FILTER (p IS NOT NULL) AS metrics_date,
       arg_max(p, scrape_date) FILTER (p IS NOT NULL) AS plays,
       arg_max_null(l, scrape_date) FILTER (p IS NOT NULL) AS likes
FROM visits
GROUP BY share_url
