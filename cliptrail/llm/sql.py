"""DuckDB reference implementations of selected queries, used by the tests to verify results."""

URL_VERDICTS = """
WITH rules(verdict, domain, start) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, domain || start AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)),
wanted AS (
    SELECT item_id, least(len(words), 13) AS width, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda i: array_to_string(words[i:i + width - 1], ' '))) AS run
    FROM texts WHERE doc_id IS NULL AND len(words) > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda i: array_to_string(words[i:i + width - 1], ' '))) AS run
    FROM texts JOIN (SELECT DISTINCT width FROM wanted) ON width <= len(words)
    WHERE doc_id IS NOT NULL),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM runs JOIN wanted USING (run))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

BEST_DOCUMENTS = r"""
WITH tokens AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)),
postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM tokens WHERE doc_id IS NOT NULL GROUP BY doc_id, term),
corpus AS (SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS terms FROM postings),
impacts AS (
    SELECT doc_id, term,
           floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * df + 1)))::BIGINT
           * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * docs // terms))) AS impact
    FROM postings, corpus),
scores AS (
    SELECT item_id, doc_id, sum(impact)::BIGINT AS score
    FROM (SELECT DISTINCT item_id, term FROM tokens WHERE doc_id IS NULL) JOIN impacts USING (term)
    GROUP BY item_id, doc_id HAVING score > 0)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 50
"""

LETTER_RUNS = r"""
SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[a-z\x{C0}-\x{FF}]+')) AS word
FROM documents
"""

# Query template: substitute a subquery that returns the words, such as LETTER_RUNS, for {runs}.
VARIANTS_OF_RUNS = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM ({runs}) WHERE length(word) >= 5 GROUP BY word HAVING n >= 3),
rests AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)),
shorter AS (SELECT word, rest AS near FROM rests WHERE rest IN (SELECT word FROM words)),
pairs AS (
    SELECT a.word, b.word AS near
    FROM rests a JOIN rests b USING (place, rest) WHERE a.word <> b.word
    UNION FROM shorter UNION SELECT near, word FROM shorter),
best AS (
    SELECT pairs.word, count(*) AS n_near, first(near ORDER BY n DESC, near) AS near, max(n) AS top
    FROM pairs JOIN words ON near = words.word GROUP BY pairs.word),
forms AS (
    SELECT word, CASE WHEN top >= 2 * n THEN near END AS form, n, coalesce(n_near, 0) AS n_near,
           CASE WHEN top >= 2 * n THEN top END AS form_n
    FROM words LEFT JOIN best USING (word)),
roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, root FROM forms JOIN roots ON form = roots.word)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""

SPELLING_VARIANTS = VARIANTS_OF_RUNS.format(runs=LETTER_RUNS)
