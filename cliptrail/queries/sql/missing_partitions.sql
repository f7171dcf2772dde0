WITH exports AS (
    SELECT parts[1] AS bucket, parts[3] AS dataset, parts[4] || '/' AS folder,
           CASE WHEN parts[-1] <> '' THEN length END AS size
    FROM (SELECT *, string_split(path, '/') AS parts FROM store_objects)
    WHERE len(parts) > 4 AND parts[2] = 'exports')
SELECT dataset, folder, row_number() OVER (PARTITION BY dataset ORDER BY folder)::INT - 1 AS pos,
       count(size) AS objects, coalesce(sum(size), 0)::BIGINT AS bytes
FROM exports ANTI JOIN (FROM exports WHERE bucket = 'mirror') USING (dataset, folder)
WHERE bucket = 'live' AND folder[:10] >= '2023-10-01'
GROUP BY dataset, folder
