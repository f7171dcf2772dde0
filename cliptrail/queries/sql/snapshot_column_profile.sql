SELECT week, column_name, count(*) AS row_count, count(*) - count(value) AS nulls,
       count(*) FILTER (value = '') AS empties, count(DISTINCT value) AS distinct_values,
       CASE WHEN regexp_matches(column_name, 'Count$|_heart$')
            THEN count(*) FILTER (NOT regexp_full_match(value, '[0-9]{1,15}')) END AS bad_counters
FROM (SELECT date_trunc('week', scrape_date)::DATE AS week, COLUMNS(* EXCLUDE (scrape_date))::VARCHAR
      FROM post_snapshots)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (week))))
GROUP BY week, column_name
