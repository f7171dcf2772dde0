"""Queries that run each operator with its production parameters: `query(spark, data_dir)`.

Inputs are read from the tables in `data_dir`. Most queries return one row per document or page,
with digests in place of texts and token ids.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptrail.llm import (
    bpe,
    contamination,
    jaccard,
    language,
    licenses,
    ngram_model,
    quality,
    repeats,
    search,
    spelling,
    toxicity,
    url_filter,
    warc,
)
from cliptrail.llm.license_rules import SIGNATURES
from cliptrail.llm.tables import row_key, save
from cliptrail.operators.frames import create_literal_df
from cliptrail.schemas import TEXT, build_schema
from cliptrail.scratch import make_scratch_path

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
BASE_LICENSE_PHRASES = ("mit license", "apache license", "general public license")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """Return the path of the production vocabulary in `folder`, defaulting to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(n_folds: int, fold: int = 2) -> Column:
    """Return whether a document hashes to the holdout `fold`, which is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and span count with a model trained on 75% of the labels."""
    docs = table(spark, data_dir, "documents")
    return language.identify(docs, language.train(docs.filter(~held_out(4)))).select(
        "doc_id",
        held_out(4).alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").cast("long").alias("n_spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` and return each page's allow/block decision and matching rule."""
    rules_df = create_literal_df(
        spark, build_schema(verdict=TEXT, host=TEXT, path=TEXT), URL_RULES
    )
    return url_filter.apply_url_rules(table(spark, data_dir, "pages"), rules_df)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and summarize the result for each document.

    Duplicate 50-word sequences are also measured, since they can be shorter than 400 bytes.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("key", F.struct(*row_key()))
    removed_bytes = F.col("n_bytes") - F.length("kept")
    n_spans = F.size("spans").cast("long")
    word_stats_df = save(
        repeats.remove_repeats(docs, window=50, unit="words", carry=["key"])
        .select(
            "key", removed_bytes.alias("passage_bytes"), n_spans.alias("n_passages")
        )
        .distinct()
    )
    byte_stats_df = repeats.remove_repeats(docs, window=400, carry=["key"]).select(
        "key",
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        n_spans.alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    return byte_stats_df.join(word_stats_df, "key").drop("key")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = table(spark, data_dir, "documents")
    return bpe.encode(docs, tokenizer_file(), with_decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count.

    Documents are linked if the Jaccard similarity of their 4-word shingles is at least 0.85.
    """
    docs = table(spark, data_dir, "documents")
    return jaccard.cluster_near_duplicates(
        docs, words=4, threshold=0.85, count_links=True
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language's calibrated rules."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    return quality.apply_quality_rules(docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "level",
        F.concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. Base phrases count even if another rule takes precedence."""
    base_rule_ids = [
        i for i, rule in enumerate(SIGNATURES) if rule.pattern in BASE_LICENSE_PHRASES
    ]

    def format_labels(labels: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.array_distinct(labels)))

    return (
        licenses.scan_licenses(table(spark, data_dir, "documents"))
        .withColumn(
            "base",
            F.filter(
                "detections", lambda detection: detection["rule"].isin(base_rule_ids)
            ),
        )
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").alias("first_word"),
            F.array_max("base.start").alias("last_word"),
            format_labels(F.col("base.label")).alias("base_labels"),
            format_labels(F.concat("base.label", "labels")).alias("labels"),
            "score",
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 13-gram overlap with the benchmark and summarize matched items."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return contamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 6/7 of the corpus."""
    corpus = ngram_model.index_words(
        table(spark, data_dir, "documents"), training=~held_out(7)
    )
    return ngram_model.score(corpus, ngram_model.train(corpus)).select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(corpus.vocabulary.layout.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the scratch directory, then read them back and list them."""
    pages = table(spark, data_dir, "pages")
    chunks = warc.build_page_chunks(pages, datetime.now(UTC))
    id_type = pages.schema["page_id"].dataType
    manifest = warc.write_archives(chunks, make_scratch_path(spark, "warc"))
    return warc.list_pages(warc.read_archives(manifest)).select(
        F.col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type),
        "intact",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the corpus."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    is_held_out = held_out(5, fold=0)
    classifier = toxicity.train(docs.filter(~is_held_out), labels.filter(~is_held_out))
    scores_df = toxicity.score(docs, classifier)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    index = search.build_index(table(spark, data_dir, "documents"))
    return search.search(index, table(spark, data_dir, "benchmark"), count=50)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to its canonical spelling, if that is one edit away."""
    return spelling.group_variants(
        spelling.extract_words(table(spark, data_dir, "documents"))
    )
