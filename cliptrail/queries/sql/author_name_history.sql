WITH days AS (
    SELECT author_id, scrape_date, author_uniqueId, author_nickname
    FROM post_snapshots
    WHERE author_id IS NOT NULL AND author_uniqueId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY author_id, scrape_date
                               ORDER BY author_uniqueId DESC, author_nickname DESC NULLS LAST) = 1),
changes AS (
    SELECT *, author_uniqueId IS DISTINCT FROM lag(author_uniqueId) OVER by_day
              OR author_nickname IS DISTINCT FROM lag(author_nickname) OVER by_day AS changed
    FROM days
    WINDOW by_day AS (PARTITION BY author_id ORDER BY scrape_date))
SELECT author_id, version, author_uniqueId, author_nickname, min(scrape_date) AS valid_from,
       lead(min(scrape_date)) OVER (PARTITION BY author_id ORDER BY version) AS valid_to,
       count(*) AS days_seen
FROM (SELECT *, sum(changed::INT) OVER (PARTITION BY author_id ORDER BY scrape_date)::INT AS version
      FROM changes)
GROUP BY author_id, version, author_uniqueId, author_nickname
