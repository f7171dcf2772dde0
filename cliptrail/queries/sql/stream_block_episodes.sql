WITH blocked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY worker_id ORDER BY fetched_at)
                           + INTERVAL 10 MINUTES AS after_pause
    FROM post_pages
    WHERE contains(html, 'Security Check'))
SELECT worker_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS pages,
       count(DISTINCT share_url) AS urls
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY worker_id ORDER BY fetched_at) AS episode
      FROM blocked)
GROUP BY worker_id, episode
