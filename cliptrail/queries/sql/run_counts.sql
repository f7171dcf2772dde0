WITH listed AS ${split_pending_urls}, made AS ${transform_captures}, unfit AS ${quarantine_captures}
SELECT run_date, strftime(date_trunc('week', run_date), '%Y-%m-%d') AS period_web,
       replace(period_web, '-', '') AS week_table, concat(period_web, '/', run_date) AS folder,
       (SELECT count(*) FROM listed WHERE job_date = run_date) AS urls,
       (SELECT count(*) FROM listed WHERE job_date = run_date AND state = 'processed') AS processed,
       (SELECT count(*) FROM listed WHERE job_date = run_date AND state = 'pending') AS pending,
       (SELECT count(DISTINCT post_id) FROM captures WHERE scrape_date = run_date) AS captured,
       (SELECT count(*) FROM unfit WHERE scrape_date = run_date) AS quarantined,
       (SELECT count(*) FROM made WHERE scrape_date = run_date) AS records,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (post_id) FROM made)
        WHERE scrape_date = run_date) AS distinct_records
FROM (SELECT job_date AS run_date FROM job_config WHERE job_date IS NOT NULL
      UNION SELECT scrape_date FROM captures)
