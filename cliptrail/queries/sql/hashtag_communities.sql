WITH RECURSIVE links AS (
    SELECT unnest([tag_a, tag_b]) AS tag, unnest([tag_b, tag_a]) AS other
    FROM ${hashtag_pairs}
    WHERE 10 * posts >= posts_a + posts_b - posts),
tags AS (SELECT DISTINCT unnest(split) AS tag FROM ${shared/counted} WHERE share_url IS NOT NULL),
reached(tag, other) AS (
    SELECT tag, tag FROM tags
    UNION
    SELECT reached.tag, links.other FROM reached JOIN links ON links.tag = reached.other)
SELECT tag, min(other) AS community, count(*) AS community_size,
       (SELECT count(*) FROM links WHERE links.tag = reached.tag) AS links
FROM reached
GROUP BY tag
