SELECT *, count(*) AS copies FROM post_snapshots GROUP BY ALL
