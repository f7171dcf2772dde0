"""Ranked lexical search: exact top-k BM25 retrieval using integer arithmetic.

`build_index` splits each input partition into shards of bounded size, so the postings of a term
that occurs in every document are spread across all shards. `search` joins query terms to the
posting lists, and each task evaluates one query block against one shard at a time with the Best
Position Algorithm. Tasks emit only documents that can still reach a query's top k.

The index stores term frequencies, and posting lists are sorted by impact at query time, so shards
remain valid when the corpus grows or the ranking parameters change.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cliptrail.llm import blocks as B
from cliptrail.llm.best_position import ImpactLists
from cliptrail.llm.tables import ascii_lower, save, utf8
from cliptrail.operators.frames import sum_or_zero
from cliptrail.operators.ordering import top_per_key
from cliptrail.scratch import broadcast_if_small, materialize_measuring

Batches = Iterator[pa.RecordBatch]

SHARD_BYTES = 8 << 20
BLOCK_TERMS = 50_000
# A shard's metadata row has a null term; its `counts` are the lengths of the `doc_ids` documents.
_POSTINGS_SCHEMA = (
    "shard long, term binary, size int, rows array<int>, counts array<int>"
)


@dataclass(frozen=True)
class Index:
    """Sharded posting lists, the number of `documents` with any term, and the total `tokens`."""

    lists: DataFrame
    documents: int
    tokens: int

    @classmethod
    def of(cls, postings_df: DataFrame) -> "Index":
        """Load an index from a table written by `build_index`."""
        lengths_df = postings_df.filter(F.isnull("term")).select(
            F.explode("counts").alias("n")
        )
        return cls(
            postings_df,
            *lengths_df.agg(F.count_if(F.col("n") > 0), sum_or_zero("n")).first(),
        )


@dataclass(frozen=True)
class Ranking:
    """BM25 with `k1` in tenths and `b` in hundredths."""

    k1: int = 20
    b: int = 50

    def norms(self, lengths: list[int], documents: int, tokens: int) -> np.ndarray:
        """Return document length norms in hundredths. The intermediate product may exceed 64 bits."""
        return np.array(
            [100 - self.b + self.b * n * documents // tokens for n in lengths]
        )

    def saturation(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation factor applied to a term's weight, in millionths."""
        return 1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1 * norms)


def build_index(
    docs: DataFrame, path: str | None = None, shard_bytes: int = SHARD_BYTES
) -> Index:
    """Index `text` in one scan without a shuffle, saving to `path` or the scratch directory.

    Terms are delimited by ASCII punctuation or whitespace, with A-Z lowercased. Null text has no
    terms. Each row is a separate document, even if its `doc_id` is null or duplicated.
    Long texts are not truncated, empty input gives an empty index, and other columns are not read.
    """
    texts_df = docs.select("doc_id", utf8("text"))
    schema = StructType.fromDDL(_POSTINGS_SCHEMA).add(
        "doc_ids", ArrayType(texts_df.schema[0].dataType)
    )
    return Index.of(
        save(
            texts_df.mapInArrow(partial(_build_postings, size=shard_bytes), schema),
            path,
        )
    )


def combine_indexes(first: Index, *others: Index) -> Index:
    """Union partial indexes into one that ranks the same as an index of the full corpus.

    This allows incremental indexing of new documents only. No data is read or written here.
    """
    indexes = [first, *others]
    postings_dfs = (
        index.lists.withColumn("shard", F.col("shard") * len(indexes) + i)
        for i, index in enumerate(indexes)
    )
    n_documents = sum(index.documents for index in indexes)
    n_tokens = sum(index.tokens for index in indexes)
    return Index(reduce(DataFrame.unionByName, postings_dfs), n_documents, n_tokens)


def search(
    index: Index,
    queries: DataFrame,
    count: int = 50,
    ranking: Ranking | None = None,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return each query's top `count` documents scoring above 0 as (item_id, rank, doc_id, score).

    A query is the set of distinct terms in the `text` of all rows sharing an `item_id`; null is a
    valid id. A term's IDF weight is floor(1000 ln((2 N + 2) / (2 df + 1))). Ties are broken by
    `doc_id`, nulls last. Queries with no indexed terms return no rows. Other columns are not read.

    There is no limit on query count or length. Queries run in blocks of about `block_terms` terms.
    """
    if count < 1:
        raise ValueError("ask for at least one document")
    query_terms_df, n_blocks = _get_query_terms(index, queries, block_terms)
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    shard_metadata_df = index.lists.filter(F.isnull("term")).withColumn(
        "block", block_ids
    )
    postings_df = index.lists.join(query_terms_df, "term").unionByName(
        shard_metadata_df, allowMissingColumns=True
    )
    schema = StructType().add("item_id", queries.schema["item_id"].dataType)
    schema.add("doc_id", index.lists.schema["doc_ids"].dataType.elementType).add(
        "score", "long"
    )
    corpus_stats = {"documents": index.documents, "tokens": index.tokens}
    candidates_df = (
        postings_df.drop("term", "size")
        .repartition("block", "shard")
        .sortWithinPartitions("block", "shard")
        .mapInArrow(
            partial(
                _score_queries,
                count=count,
                ranking=ranking or Ranking(),
                **corpus_stats,
            ),
            schema,
        )
    )
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked_df = top_per_key(candidates_df, ["item_id"], order, count, "rank")
    return ranked_df.select("item_id", "rank", "doc_id", "score")


def _get_query_terms(
    index: Index, queries: DataFrame, block_terms: int
) -> tuple[DataFrame, int]:
    """Return (term, block, items, weight) rows for positive-weight terms, and the block count."""
    terms = F.regexp_extract_all(
        ascii_lower(F.col("text")), F.lit(B.PLAIN_WORD_PATTERN), 0
    )
    term = F.explode(terms.cast("array<binary>")).alias("term")
    query_terms_df, (n_terms,) = materialize_measuring(
        queries.select("item_id", term).distinct(), F.count("*")
    )
    n_blocks = (n_terms or 0) // block_terms + 1
    idf_ratio = F.lit(2.0 * index.documents + 2) / (2 * F.sum("size") + 1)
    weights_df = (
        index.lists.join(
            broadcast_if_small(query_terms_df.select("term").distinct()), "term"
        )
        .groupBy("term")
        .agg(F.floor(1000 * F.ln(idf_ratio)).alias("weight"))
        .filter(F.col("weight") > 0)
    )
    block = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).alias("block")
    queries_by_term_df = query_terms_df.groupBy("term", block).agg(
        F.collect_list(F.struct("item_id")).alias("items")
    )
    return broadcast_if_small(queries_by_term_df.join(weights_df, "term")), n_blocks


def _build_postings(batches: Batches, size: int) -> Batches:
    first_shard_id = TaskContext.get().partitionId() << 32
    for shard_id, block in enumerate(B.blocks(batches, size=size), first_shard_id):
        # Number rows in `doc_id` order so that each shard can break ties locally.
        block = block.sort_by("doc_id")
        words = B.Words.of(block["text"], B.PLAIN_WORD_PATTERN)
        terms, rows, posting_indices = B.distinct_pairs(
            words.codes, B.owners(words.bounds)
        )
        bounds = np.searchsorted(terms, np.arange(len(words.vocabulary) + 2))
        metadata_bounds = np.append(np.zeros(len(bounds) - 1, np.int64), len(block))
        counts = np.concatenate([np.bincount(posting_indices), np.diff(words.bounds)])
        columns = {
            "shard": np.full(len(bounds) - 1, shard_id),
            "term": pa.concat_arrays([words.vocabulary, pa.nulls(1, pa.binary())]),
            "size": np.diff(bounds).astype(np.int32),
            "rows": B.list_column(rows.astype(np.int32), bounds),
            "counts": B.list_column(counts.astype(np.int32), bounds + metadata_bounds),
            "doc_ids": B.list_column(block["doc_id"], metadata_bounds),
        }
        yield pa.record_batch(columns)


def _iter_shards(batches: Batches) -> Batches:
    for batch in B.align_batches_to_groups(batches, ["block", "shard"]):
        bounds = B.run_bounds(batch["block"].to_numpy(), batch["shard"].to_numpy())
        yield from (
            batch.slice(start, stop - start) for start, stop in pairwise(bounds)
        )


def _score_queries(
    batches: Batches, count: int, ranking: Ranking, documents: int, tokens: int
) -> Batches:
    for _, shards in groupby(
        _iter_shards(batches), lambda shard: shard["block"][0].as_py()
    ):
        # Track each query's running top scores for earlier termination on the task's next shard.
        top_scores = defaultdict(partial(np.empty, 0, np.int64))
        for shard in filter(lambda shard: len(shard) > 1, shards):
            is_posting_list = shard["weight"].is_valid()
            metadata = shard.filter(pc.invert(is_posting_list))
            postings = shard.filter(is_posting_list)
            norms = ranking.norms(metadata["counts"][0].as_py(), documents, tokens)
            impacts = _build_impact_lists(postings, ranking, norms)
            query_ids, terms_by_query = _group_postings_by_query(postings)
            hits = []
            for query_id, terms in zip(
                query_ids.to_pylist(), terms_by_query, strict=True
            ):
                hits.append(impacts.top(terms, count, top_scores[query_id]))
                top_scores[query_id] = np.sort(
                    np.append(top_scores[query_id], hits[-1].scores)
                )[-count:]
            top_rows, scores, _ = zip(*hits, strict=True)
            result = {
                "item_id": query_ids.take(
                    B.owners(B.lengths_to_bounds([len(rows) for rows in top_rows]))
                ),
                "doc_id": metadata["doc_ids"].flatten().take(np.concatenate(top_rows)),
                "score": np.concatenate(scores),
            }
            yield pa.record_batch(result)


def _build_impact_lists(
    postings: pa.RecordBatch, ranking: Ranking, norms: np.ndarray
) -> ImpactLists:
    sizes = pc.list_value_length(postings["rows"]).to_numpy()
    rows, term_freqs = (
        postings[name].flatten().to_numpy().astype(np.int64)
        for name in ("rows", "counts")
    )
    weights = np.repeat(postings["weight"].to_numpy(), sizes)
    return ImpactLists(
        B.lengths_to_bounds(sizes),
        rows,
        weights * ranking.saturation(term_freqs, norms[rows]),
    )


def _group_postings_by_query(
    postings: pa.RecordBatch,
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the distinct query ids in `postings` and the posting list indices for each query."""
    (query_ids,) = postings["items"].flatten().flatten()
    encoded_ids = query_ids.dictionary_encode(null_encoding="encode")
    term_indices = pc.list_parent_indices(postings["items"]).to_numpy()
    query_indices, term_indices, _ = B.distinct_pairs(
        encoded_ids.indices.to_numpy(), term_indices
    )
    return encoded_ids.dictionary, np.split(
        term_indices, B.run_bounds(query_indices)[1:-1]
    )
