WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS n
    FROM (SELECT DISTINCT share_url, unnest(split) AS tag FROM ${shared/counted} WHERE share_url IS NOT NULL))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts, a.n AS posts_a, b.n AS posts_b,
       count(*) / (a.n + b.n - count(*)) AS jaccard,
       count(*) * (SELECT count(DISTINCT share_url) FROM post_snapshots) / (a.n * b.n) AS lift
FROM uses a JOIN uses b ON a.share_url = b.share_url AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
HAVING count(*) >= 2
