WITH hits AS (
    SELECT DISTINCT split_part(path, '/', 2) AS keyword, share_url
    FROM ${scan_json_lenient}
    WHERE share_url IS NOT NULL),
posts AS (SELECT share_url, max(play_count) AS best FROM ${shared/counted} GROUP BY ALL)
SELECT keyword, count(hits.share_url) AS found, count(posts.share_url) AS revisited,
       coalesce(sum(best), 0)::BIGINT AS plays,
       first(hits.share_url ORDER BY best DESC, hits.share_url) FILTER (best IS NOT NULL) AS top_url
FROM (SELECT DISTINCT keyword FROM search_keywords)
LEFT JOIN hits USING (keyword)
LEFT JOIN posts ON posts.share_url = hits.share_url
GROUP BY keyword
