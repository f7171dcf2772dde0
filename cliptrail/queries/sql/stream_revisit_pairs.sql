WITH visits AS ${shared/counted}
SELECT DISTINCT a.share_url, a.scrape_date AS date_3d, b.scrape_date AS date_7d,
       a.play_count AS plays_3d, b.play_count AS plays_7d
FROM visits a JOIN visits b ON b.share_url = a.share_url AND b.scrape_date = a.scrape_date + 4
WHERE a.rescrape_3d = 1 AND b.rescrape_7d = 1 AND a.play_count > 0 AND b.play_count >= 2 * a.play_count
