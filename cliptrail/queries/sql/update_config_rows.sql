SELECT * REPLACE (if(region = 'east' AND rescrape_7d = 1, job_date + 1, job_date) AS job_date),
       count(*) FILTER (region = 'east' AND rescrape_7d = 1) OVER () AS affected_rows
FROM job_config
