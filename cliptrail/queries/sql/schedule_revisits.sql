WITH first_sightings AS (
    SELECT share_url, aweme_id, string_split(path, '_')[-3] AS region,
           try_strptime(string_split(path, '_')[-1], '%Y%m%d.json')::DATE AS seen
    FROM ${scan_json_lenient}
    WHERE share_url IS NOT NULL AND seen IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY share_url ORDER BY seen, region, aweme_id NULLS FIRST) = 1)
SELECT seen + days AS job_date, strftime(date_trunc('week', seen), '%Y-%m-%d') AS period, aweme_id,
       share_url, region, seen AS first_seen_date, NULL::TIMESTAMP AS create_time,
       (days = 3)::TINYINT AS rescrape_3d, (days = 7)::TINYINT AS rescrape_7d
FROM first_sightings, unnest([3, 7]) visits(days)
