WITH tracks AS (
    SELECT week, music_id, max(title) AS music_title, count(*) AS posts,
           list_unique(flatten(list(author_ids)))::BIGINT AS authors, coalesce(sum(best), 0)::BIGINT AS plays
    FROM (SELECT week, music_id, share_url, max(music_title) AS title, list(author_id) AS author_ids,
                 max(play_count) AS best
          FROM ${shared/counted}
          WHERE share_url IS NOT NULL AND music_id <> ''
          GROUP BY ALL)
    GROUP BY ALL)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY posts DESC, plays DESC, music_id)::INT AS place,
       * EXCLUDE (week), min(week) OVER (PARTITION BY music_id) AS first_week
FROM tracks
QUALIFY place <= 20
