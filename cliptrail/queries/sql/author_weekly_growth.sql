WITH counted AS (FROM ${shared/counted} WHERE author_id IS NOT NULL),
reach AS (
    SELECT author_id, week, count(share_url) AS posts,
           coalesce(sum(best) FILTER (share_url IS NOT NULL), 0)::BIGINT AS plays
    FROM (SELECT author_id, week, share_url, max(play_count) AS best FROM counted GROUP BY ALL)
    GROUP BY ALL),
audience AS (
    SELECT author_id, week, first(follower_count ORDER BY scrape_date DESC, follower_count DESC) AS followers
    FROM counted
    WHERE follower_count IS NOT NULL
    GROUP BY ALL)
SELECT r.*, now.followers, earlier.week AS previous_week,
       now.followers - earlier.followers AS follower_change,
       follower_change / nullif(earlier.followers, 0) AS follower_growth
FROM reach r
LEFT JOIN audience now ON now.author_id = r.author_id AND now.week = r.week
ASOF LEFT JOIN audience earlier ON earlier.author_id = r.author_id AND r.week > earlier.week
