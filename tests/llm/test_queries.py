"""Compare each query with a brute-force reference implementation on the sample tables."""

import math
import struct
from base64 import b32encode
from collections import Counter
from functools import cache
from hashlib import sha1, sha256
from zlib import crc32

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from cliptrail.llm import language, quality, queries, sql
from cliptrail.llm.blocks import rolling_hashes
from tests.helpers import to_multiset, read_parquet_rows
from tests.llm import brute_force
from tests.llm.corpus import by_id


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_parquet_rows(data_dir, "documents")
        )
    )


def digest(data):
    return sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, sql.URL_VERDICTS),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
        (queries.best_documents, sql.BEST_DOCUMENTS),
        (queries.spelling_variants, sql.SPELLING_VARIANTS),
    ],
    ids=["url_verdicts", "benchmark_overlap", "best_documents", "spelling_variants"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result_df = query(spark, data_dir)
        expected = conn.sql(statement)
        assert result_df.columns == expected.columns
        assert to_multiset(result_df.collect()) == to_multiset(expected.fetchall())


def test_repeated_passages(spark, data_dir, texts):
    encoded_texts = [(text or "").encode() for text in texts.values()]
    expected = []
    for doc_id, text, spans in zip(
        texts,
        encoded_texts,
        brute_force.find_repeated_spans(encoded_texts, 400),
        strict=True,
    ):
        cleaned_text = brute_force.remove_spans(text, spans)
        expected.append(
            (
                doc_id,
                len(text),
                len(text) - len(cleaned_text),
                len(spans),
                digest(cleaned_text),
            )
        )
    rows = by_id(queries.repeated_passages(spark, data_dir))
    assert [row[:5] for row in rows] == expected
    words = [tuple(brute_force.split_on_whitespace(text)) for text in texts.values()]
    for row, passages in zip(
        rows, brute_force.find_repeated_spans(words, 50), strict=True
    ):
        assert (row.n_passages, row.passage_bytes > 0) == (
            len(passages),
            bool(passages),
        )


def test_token_ids(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                digest(struct.pack(f"<{len(ids)}I", *ids)),
                digest(decoded),
            )
        )
    assert by_id(queries.token_ids(spark, data_dir)) == expected


def test_near_duplicate_clusters(spark, data_dir, texts):
    rows = queries.near_copy_classes(spark, data_dir).collect()
    clusters = {row.doc_id: (row.n_shingles, row.component_id) for row in rows}
    assert clusters == brute_force.find_duplicate_clusters(texts, 4, 85)
    link_counts = Counter(
        doc_id for pair in brute_force.links(texts, 4, 85) for doc_id in pair
    )
    assert {row.doc_id: row.n_links for row in rows} == {
        doc_id: link_counts[doc_id] for doc_id in texts
    }


def test_quality_verdicts(spark, data_dir, texts):
    rows = by_id(queries.quality_verdicts(spark, data_dir))
    for row, text in zip(rows, texts.values(), strict=True):
        assert brute_force.quality_counts(text).items() <= row.asDict().items()
        assert not (row.kept and row.base_failed)
    positive_ids = {
        row["doc_id"]
        for row in read_parquet_rows(data_dir, "labels")
        if row["quality"] == 1
    }
    rejected_ids = {row.doc_id for row in rows if not row.kept and not row.base_failed}
    assert (
        len(rejected_ids & positive_ids) <= 0.05 * len(positive_ids) < len(rejected_ids)
    )
    labeled_ids = [
        row["doc_id"]
        for row in read_parquet_rows(data_dir, "labels")
        if row["quality"] is not None
    ]
    metrics = quality.compute_quality_metrics(
        queries.table(spark, data_dir, "documents")
    ).collect()
    assert {
        row.doc_id: (row.level, row.kept) for row in rows
    } == brute_force.quality_verdicts(
        metrics,
        {doc_id: doc_id in positive_ids for doc_id in labeled_ids},
        quality.RULES,
        quality.LEVELS,
    )


def test_benchmark_overlap(spark, data_dir, texts):
    items = [
        (row["item_id"], row["text"])
        for row in read_parquet_rows(data_dir, "benchmark")
    ]
    overlaps = brute_force.contamination(texts.values(), items, 13)
    expected = []
    for doc_id, (n_words, spans, item_ids) in zip(texts, overlaps, strict=True):
        n_matched = sum(end - start for start, end in spans)
        ids_digest = digest(",".join(item_ids).encode())
        expected.append(
            (
                doc_id,
                n_words,
                n_matched,
                len(item_ids),
                ids_digest,
                n_matched > 0 and 20 * n_matched >= n_words,
            )
        )
    assert by_id(queries.benchmark_overlap(spark, data_dir)) == expected


def test_document_languages(spark, data_dir):
    docs_by_id = {
        row["doc_id"]: row for row in read_parquet_rows(data_dir, "documents")
    }
    rows = queries.document_languages(spark, data_dir).collect()
    is_correct = []
    assert sorted(row.doc_id for row in rows) == sorted(docs_by_id)
    for row in rows:
        text = docs_by_id[row.doc_id]["text"]
        lang = docs_by_id[row.doc_id]["lang"]
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= row.score <= 1
        if row.held_out and text and lang:
            is_correct.append(row.lang_pred == lang)
    assert sum(is_correct) >= 0.97 * len(is_correct)

    @cache
    def hash_to_slot(ngram):
        code_points = np.array([*map(ord, ngram)], np.uint32)
        return (
            int(rolling_hashes(code_points, len(ngram))[0]) >> 64 - language.SLOT_BITS
        )

    training_rows = [docs_by_id[row.doc_id] for row in rows if not row.held_out]
    predict_language = brute_force.train_language_identifier(
        [(r["text"], r["lang"]) for r in training_rows if r["lang"]], hash_to_slot
    )
    for row in rows:
        assert (row.lang_pred, row.n_spans) == predict_language(
            docs_by_id[row.doc_id]["text"]
        )


def test_url_verdicts(spark, data_dir):
    expected = [
        (page["page_id"], *brute_force.classify_url(page["url"], queries.URL_RULES))
        for page in read_parquet_rows(data_dir, "pages")
    ]
    assert by_id(queries.url_verdicts(spark, data_dir)) == sorted(expected)


def test_license_mentions(spark, data_dir, texts):
    phrase_labels = dict(
        zip(queries.BASE_LICENSE_PHRASES, ("mit", "apache", "gpl"), strict=True)
    )
    rows = by_id(queries.license_mentions(spark, data_dir))
    for row, (doc_id, text) in zip(rows, texts.items(), strict=True):
        words = brute_force.extract_normalized_words(text)
        matches = {
            start: label
            for phrase, label in phrase_labels.items()
            for start, window in enumerate(
                brute_force.windows(words, phrase.count(" ") + 1)
            )
            if " ".join(window) == phrase
        }
        match_stats = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row[:6] == (
            doc_id,
            len(words),
            *match_stats,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row.labels.split(","))
        assert ("cc-by-nc" in row.labels) == (
            " cc by nc " in " ".join(["", *words, ""])
        )


def test_language_model_scores(spark, data_dir, texts):
    tokens = {doc_id: brute_force.tokenize(text) for doc_id, text in texts.items()}
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        word for doc_id in tokens.keys() - held_out_ids for word in tokens[doc_id]
    )
    total = counts.total()
    rows = by_id(queries.language_model_scores(spark, data_dir))
    reference_scorer = brute_force.train_language_model(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], (0.9, 0.9)
    )
    for row, (doc_id, words) in zip(rows, tokens.items(), strict=True):
        assert row[:5] == (
            doc_id,
            doc_id in held_out_ids,
            len(words),
            sum(w in counts for w in words),
            total,
        )
        unigram_score = sum(
            math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in words
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-12)
        assert row.score == pytest.approx(
            reference_scorer(texts[doc_id]), abs=0.01 * len(words)
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_archived_pages(spark, data_dir):
    first_id_by_payload, expected = {}, []
    for page_id, html in sorted(
        (row["page_id"], row["html"]) for row in read_parquet_rows(data_dir, "pages")
    ):
        payload = (html or "").encode()
        record_fields = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *record_fields,
                True,
            )
        )
    assert by_id(queries.archived_pages(spark, data_dir)) == expected


def test_toxicity_scores(spark, data_dir, texts):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(data_dir, "labels")
    }
    rows = by_id(queries.toxicity_scores(spark, data_dir))
    confusion_matrix = Counter()
    for row, doc_id in zip(rows, texts, strict=True):
        assert row[:2] == (doc_id, crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        confusion_matrix[labels.get(doc_id), row.predicted] += row.held_out
    assert (
        confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 10 * confusion_matrix[0, 1]
    )
