WITH records AS (FROM ${shared/search_elements} WHERE json_type(element) = 'OBJECT'),
keys AS (
    SELECT e.key AS column_name, count(*) FILTER (e.type <> 'NULL') AS filled,
           list_sort(list(DISTINCT replace(e.type, 'UBIGINT', 'BIGINT')) FILTER (e.type <> 'NULL')) AS types
    FROM records, json_each(element) e
    GROUP BY e.key)
SELECT column_name,
       CASE WHEN types IN (['BOOLEAN'], ['BIGINT'], ['ARRAY']) THEN lower(types[1])
            WHEN types IN (['DOUBLE'], ['BIGINT', 'DOUBLE']) THEN 'double'
            WHEN types = ['OBJECT'] THEN 'struct' ELSE 'string' END AS data_type,
       filled, (SELECT count(*) FROM records) - filled AS nulls
FROM keys
