SELECT week, region, is_ads, count(*) AS posts, list_unique(flatten(list(author_ids)))::BIGINT AS authors,
       coalesce(sum(play_count), 0)::BIGINT AS plays,
       sum(coalesce(like_count, 0) + coalesce(comment_count, 0) + coalesce(share_count, 0))::BIGINT
           AS interactions,
       interactions / nullif(plays, 0) AS engagement_rate, median(play_count)::DOUBLE AS median_plays
FROM (SELECT week, region, is_ads, share_url, list(author_id) AS author_ids, max(COLUMNS('_count$'))
      FROM ${shared/counted}
      WHERE share_url IS NOT NULL
      GROUP BY ALL)
GROUP BY week, region, is_ads
