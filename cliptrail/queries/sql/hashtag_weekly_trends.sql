WITH tags AS (
    SELECT week, tag, count(*) AS posts, list_unique(flatten(list(author_ids)))::BIGINT AS authors,
           coalesce(sum(best), 0)::BIGINT AS plays
    FROM (SELECT week, tag, share_url, list(author_id) AS author_ids, max(play_count) AS best
          FROM (SELECT *, unnest(split) AS tag FROM ${shared/counted})
          WHERE share_url IS NOT NULL
          GROUP BY ALL)
    GROUP BY ALL)
SELECT t.*, t.posts - coalesce(b.posts, 0) AS post_change,
       rank() OVER (PARTITION BY t.week ORDER BY t.posts DESC) AS place
FROM tags t LEFT JOIN tags b ON b.tag = t.tag AND b.week = t.week - 7
