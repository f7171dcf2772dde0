"""Brute-force Python reference implementations of the operators."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations, groupby


def lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(tokens, width):
    return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]


def positions_to_spans(positions):
    starts = sorted(p for p in positions if p - 1 not in positions)
    return list(
        zip(
            starts,
            sorted(p + 1 for p in positions if p + 1 not in positions),
            strict=True,
        )
    )


def find_repeated_spans(sequences, width):
    """Return the maximal spans covered by repeated n-grams in each sequence (bytes or tuple)."""
    starts = [range(len(tokens) - width + 1) for tokens in sequences]
    pairs = list(zip(sequences, starts, strict=True))
    counts = Counter(
        tokens[i : i + width] for tokens, offsets in pairs for i in offsets
    )
    result = []
    for tokens, offsets in pairs:
        spans = []
        for i in (i for i in offsets if counts[tokens[i : i + width]] > 1):
            start = spans.pop()[0] if spans and spans[-1][1] >= i else i
            spans.append((start, i + width))
        result.append(spans)
    return result


def remove_spans(data, spans):
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return b"".join(
        data[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )


def shingle_set(text, width):
    words = split_on_whitespace(lower(text))
    return set(windows(words, min(width, len(words)))) if words else set()


def links(texts, width, threshold_percent):
    """Given {id: text}, return all ID pairs whose Jaccard similarity meets the threshold."""
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingles):
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    return [
        (a, b)
        for a, b in {
            pair
            for doc_ids in inverted_index.values()
            for pair in combinations(doc_ids, 2)
        }
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]


def find_duplicate_clusters(texts, width, threshold_percent):
    """Given {id: text}, return {id: (shingle count, lowest ID in its connected component)}."""
    components = {doc_id: doc_id for doc_id in texts}
    for a, b in links(texts, width, threshold_percent):
        if components[a] != components[b]:
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if root == high else root
                for doc_id, root in components.items()
            }
    return {
        doc_id: (len(shingle_set(text, width)), components[doc_id])
        for doc_id, text in texts.items()
    }


def quality_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    n_repeat_words = sum(
        end - start for start, end in find_repeated_spans([tuple(words)], 5)[0]
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    }


def contamination(texts, items, width):
    """Yield (word count, matched spans, sorted IDs of matched benchmark items) for each text."""
    inverted_index = defaultdict(set)
    for item_id, text in items:
        if words := extract_normalized_words(text):
            for ngram in windows(words, min(width, len(words))):
                inverted_index[ngram].add(item_id)
    lengths = set(map(len, inverted_index))
    for text in texts:
        words = extract_normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(windows(words, length)):
                if ngram in inverted_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= inverted_index[ngram]
        yield len(words), positions_to_spans(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def classify_url(url, rules):
    """Return (host, path, rule, verdict) for a URL, given rules as (verdict, host, path)."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower(host)
    matching_rules = [
        (len(domain + path_prefix), verdict == "block", domain + path_prefix, verdict)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, False, None, "allow"))[2:]


def tokenize(text):
    return [*split_on_whitespace(lower(text)), ""]


def train_language_model(training_texts, discounts):
    """Return a function giving a text's log10 probability under interpolated absolute discounting."""
    unigrams = Counter()
    next_word_counts = defaultdict(Counter)

    def iter_ngrams(text):
        padded = [""] * len(discounts) + tokenize(text)
        for i in range(len(discounts), len(padded)):
            yield [
                tuple(padded[i - n : i]) for n in range(1, len(discounts) + 1)
            ], padded[i]

    for text in training_texts:
        for contexts, word in iter_ngrams(text):
            unigrams[word] += 1
            for context in contexts:
                next_word_counts[context][word] += 1
    smoothed_total = unigrams.total() + len(unigrams) + 1

    def compute_probability(contexts, word):
        p = (unigrams[word] + 1) / smoothed_total
        for context, discount in zip(contexts, discounts, strict=True):
            if counts := next_word_counts.get(context):
                p = (
                    max(counts[word] - discount, 0) + discount * len(counts) * p
                ) / counts.total()
        return p

    return lambda text: sum(
        math.log10(compute_probability(*ngram)) for ngram in iter_ngrams(text)
    )


def rank_by_bm25(docs, items, count, k1=20, b=50):
    """Score every document and return the top (item_id, rank, doc_id, score) rows per item.

    `docs` and `items` are lists of (id, text).
    """
    doc_terms = [
        (doc_id, Counter(extract_normalized_words(text)))
        for doc_id, text in docs
        if extract_normalized_words(text)
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)
    total_length = sum(term_freqs.total() for _, term_freqs in doc_terms)
    query_terms = defaultdict(set)
    rows = []
    for query_id, text in items:
        query_terms[query_id].update(extract_normalized_words(text))

    def score_term(term, term_freqs, doc_length):
        idf = math.floor(
            1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 100 - b + b * doc_length * len(doc_terms) // total_length
        return idf * (
            10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm)
        )

    def score_document(terms, term_freqs):
        doc_length = term_freqs.total()
        return sum(
            score_term(term, term_freqs, doc_length)
            for term in terms & term_freqs.keys()
        )

    for item_id, terms in query_terms.items():
        scores = [
            (doc_id, score)
            for doc_id, term_freqs in doc_terms
            if (score := score_document(terms, term_freqs))
        ]
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        rows += [(item_id, rank, *hit) for rank, hit in enumerate(scores[:count], 1)]
    return rows


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right, strict=True)) == 1
    shorter, longer = sorted((left, right), key=len)
    if len(longer) > len(shorter) + 1:
        return False
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def find_spelling_variants(counts, min_frequency_ratio=2):
    """Given {word: n}, compare all pairs and return (word, form, root, n, n_near, form_n) rows."""
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }

    def find_preferred_form(word):
        best = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        return (
            best
            if best is not None and counts[best] >= min_frequency_ratio * counts[word]
            else None
        )

    def find_root(word):
        return (
            word
            if find_preferred_form(word) is None
            else find_root(find_preferred_form(word))
        )

    return [
        (
            w,
            find_preferred_form(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(find_preferred_form(w)),
        )
        for w, n in counts.items()
    ]


def train_language_identifier(labelled_texts, hash_ngram, penalty=15, max_score_gap=6):
    """Train on (text, lang) pairs and return a language classifier for single-script texts.

    The classifier returns (language, span count). `hash_ngram` maps a character n-gram to its
    count bucket.
    """

    def extract_words(text):
        return "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()

    @cache
    def get_buckets(word):
        return [
            hash_ngram("".join(ngram))
            for n in (1, 2, 3, 4)
            for ngram in windows(f"\0{word}\0", n)
        ][1:]

    counts = defaultdict(Counter)
    for text, lang in labelled_texts:
        counts[lang].update(
            bucket for word in extract_words(text) for bucket in get_buckets(word)
        )
    totals = {lang: counts[lang].total() for lang in sorted(counts)}

    @cache
    def get_weights(bucket):
        freqs = {lang: counts[lang][bucket] / total for lang, total in totals.items()}
        mean_freq = sum(freqs.values()) / len(freqs)
        return {
            lang: math.log(freq + 0.01 * mean_freq + 1e-12)
            for lang, freq in freqs.items()
        }

    @cache
    def score_word(word):
        raw_scores = {
            lang: sum(get_weights(bucket)[lang] for bucket in get_buckets(word)) / 4
            for lang in totals
        }
        return {
            lang: max(score - max(raw_scores.values()), -max_score_gap)
            for lang, score in raw_scores.items()
        }

    def identify_language(text):
        words, path_scores, backpointers = (
            extract_words(text),
            dict.fromkeys(totals, 0.0),
            [],
        )
        for word in words:
            best_lang = max(path_scores, key=path_scores.get)
            switch_score = path_scores[best_lang] - penalty
            backpointers.append(
                {
                    lang: lang if path_scores[lang] >= switch_score else best_lang
                    for lang in path_scores
                }
            )
            path_scores = {
                lang: max(path_scores[lang], switch_score) + score
                for lang, score in score_word(word).items()
            }
        lang, letter_counts, path = max(path_scores, key=path_scores.get), Counter(), []
        for word, predecessors in zip(
            reversed(words), reversed(backpointers), strict=True
        ):
            letter_counts[lang] += len(word)
            path.append(lang)
            lang = predecessors[lang]
        return max(sorted(letter_counts), key=letter_counts.get, default="und"), len(
            [*groupby(path)]
        )

    return identify_language


def quality_verdicts(rows, labels, rules, max_level, risk=Fraction(1, 20), alpha=0.05):
    """Return {doc_id: (level, kept)}, given quality metric rows and {doc_id: is_good} labels."""

    def fails_any_rule(row, level):
        return any(
            row[denominator]
            and row[numerator] / row[denominator]
            > lenient + level * ((strict - lenient) / max_level)
            for _, numerator, denominator, lenient, strict in rules
        )

    strata, selected_levels = defaultdict(list), {}
    for row in rows:
        if row["doc_id"] in labels and not row["base_failed"]:
            strata[row["stratum"]].append(row)
    for stratum, stratum_rows in strata.items():
        n_good, gains = sum(labels[row["doc_id"]] for row in stratum_rows), {}
        for level in range(max_level + 1):
            rejected_by_label = Counter(
                labels[row["doc_id"]]
                for row in stratum_rows
                if fails_any_rule(row, level)
            )
            tail_range = range(rejected_by_label[True] + 1)
            p_value = sum(
                math.comb(n_good, k) * risk**k * (1 - risk) ** (n_good - k)
                for k in tail_range
            )
            if p_value <= alpha / len(strata):
                gains[level] = rejected_by_label[False] - rejected_by_label[True]
        if best_levels := [
            level for level in gains if gains[level] == max(gains.values())
        ]:
            selected_levels[stratum] = best_levels[(len(best_levels) - 1) // 2]

    def classify_row(row):
        level = selected_levels.get(row["stratum"])
        return level, not row["base_failed"] and (
            level is None or not fails_any_rule(row, level)
        )

    return {row["doc_id"]: classify_row(row) for row in rows}
