SELECT week, region,
       row_number() OVER (PARTITION BY week, region ORDER BY plays DESC, share_url)::INT AS place,
       share_url, author_id, plays,
       plays / nullif(sum(plays) OVER (PARTITION BY week, region), 0) AS play_share
FROM (SELECT week, region, share_url, max(author_id) AS author_id, max(play_count) AS plays
      FROM ${shared/counted}
      WHERE share_url IS NOT NULL AND play_count IS NOT NULL
      GROUP BY ALL)
QUALIFY place <= 10
