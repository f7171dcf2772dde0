"""Corpus pipeline: filter, deduplicate, remove repeated passages, decontaminate and tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `labels` and `benchmark` tables.
All stages but the last preserve their input columns, regardless of column names. Empty input
produces empty output. This module is part of `cliptrail.llm`.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptrail.llm import bpe, contamination, jaccard, quality, repeats
from cliptrail.llm.blocks import WHITESPACE_WORD_PATTERN
from cliptrail.llm.queries import table, tokenizer_file
from cliptrail.llm.stages import run_stages
from cliptrail.llm.tables import ROW_KEY, join_sparse, row_key, save, temporary_tables
from cliptrail.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Very long texts are evaluated in full, and duplicate rows are kept or dropped together.
    """
    quality_df = quality.apply_quality_rules(docs, table(spark, sf_dir, "labels"))
    rejected_keys_df = save(quality_df.filter("NOT kept").select(*ROW_KEY).distinct())
    keyed_df = docs.select(*row_key(), F.struct("*").alias("row"))
    return join_sparse(keyed_df, rejected_keys_df, ROW_KEY, "anti").select("row.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (5-word shingles, Jaccard >= 0.8).

    If several rows share that ID, keep the one with the longest text, breaking ties by greatest
    text and then by greatest JSON representation. Rows with no words or a null ID are never
    duplicates and are kept. Very long texts are compared in full. A non-integer ID raises an error.
    """
    clusters_df = jaccard.cluster_near_duplicates(docs, words=5, threshold=0.8)
    keyed_df = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    is_duplicate = F.col("doc_id") != F.col("component_id")
    affected_ids_df = save(
        clusters_df.join(keyed_df.groupBy("doc_id").count(), "doc_id")
        .filter(is_duplicate | (F.col("count") > 1))
        .select("doc_id", is_duplicate.alias("is_copy"))
    )
    result_df = join_sparse(keyed_df, affected_ids_df, ["doc_id"], "anti")
    repeated_ids_df = affected_ids_df.filter("NOT is_copy")
    if not repeated_ids_df.isEmpty():
        sort_key = F.struct(F.length("row.text"), "row.text", F.to_json("row"))
        longest_row = F.max_by("row", sort_key).alias("row")
        deduplicated_df = (
            join_sparse(keyed_df, repeated_ids_df, ["doc_id"], "semi")
            .groupBy("doc_id")
            .agg(longest_row)
        )
        result_df = result_df.unionByName(deduplicated_df)
    return result_df.select("row.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-word sequence that occurs more than once, and update `n_chars`.

    Documents that lose all their words are dropped. Those without repeats, including null texts,
    are unchanged. Very long texts are searched in full. Duplicate rows count as repeats of each
    other, so all copies are dropped if they have 50 or more words.
    """
    metadata = F.struct("*").withField("text", F.substring("text", 1, 0)).alias("row")
    cleaned_df = repeats.remove_repeats(
        docs.select("doc_id", "text", metadata), 50, "words", carry=["row"]
    )
    text = F.col("kept").cast("string")
    has_repeats = F.size("spans") > 0
    row = F.col("row").withField("text", F.when(F.col("row.text").isNotNull(), text))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.when(has_repeats, F.length(text)).otherwise(row["n_chars"])
        )
    return (
        cleaned_df.filter(~has_repeats | text.rlike(WHITESPACE_WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark n-grams cover 5% or more of the words.

    Null and empty texts are kept, very long texts are searched in full, and duplicate rows are kept
    or dropped together.
    """
    index = contamination.index_benchmark(table(spark, sf_dir, "benchmark"))
    input_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    flagged_df = contamination.search(input_df, index, carry=["row"])
    return flagged_df.filter("NOT contaminated").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, packed token `ids` and `n_tokens` for every row, including duplicates.

    Null and empty texts produce no tokens, and very long texts are encoded in full.
    """
    return bpe.encode(docs, tokenizer_file()).select("doc_id", "ids", "n_tokens")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each output as Parquet for the next stage."""
    docs = table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as save_temporary:
        for _, stage in filter_stages:
            docs = save_temporary(stage(spark, docs, sf_dir))
        return save(final_stage(spark, docs, sf_dir))


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline and save each stage's table. Rerun the same command to resume."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' tables"
    )
    args = parser.parse_args(arguments)
    for stage in run_stages(build_session(), STAGES, args.tables, args.output):
        print(
            f"{stage.name}: {stage.rows_written:,} of {stage.rows_read:,} rows in {stage.table}"
        )


if __name__ == "__main__":
    main()
