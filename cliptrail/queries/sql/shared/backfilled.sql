SELECT DISTINCT * EXCLUDE (post_id), true AS reloaded FROM ${transform_captures}
UNION ALL
SELECT *, false FROM post_snapshots ANTI JOIN captures USING (scrape_date)
