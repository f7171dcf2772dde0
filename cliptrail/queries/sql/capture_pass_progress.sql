SELECT job_date, pass::INT AS pass_no, count(*) AS pending_before,
       count(*) FILTER (won_in = pass AND kind = 'video') AS videos_captured,
       count(*) FILTER (won_in = pass AND kind = 'photo') AS photos_captured,
       count(*) FILTER (won_in IS DISTINCT FROM pass) AS pending_after
FROM (SELECT job_date, kind, pass_no AS won_in, unnest(range(1, coalesce(pass_no, 20) + 1)) AS pass
      FROM ${capture_due_posts}
      WHERE state IN ('captured', 'failed'))
GROUP BY ALL
