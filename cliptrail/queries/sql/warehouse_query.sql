SELECT job_date, region, count(*) AS visits, count(DISTINCT share_url) AS urls,
       count(*) FILTER (rescrape_3d = 1) AS due_3d, count(*) FILTER (rescrape_7d = 1) AS due_7d
FROM job_config
WHERE job_date BETWEEN DATE '2024-12-30' AND DATE '2025-01-13'
GROUP BY ALL
