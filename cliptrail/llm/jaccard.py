"""Near-duplicate clustering with an exact Jaccard similarity join over word shingles (n-grams).

1. Deduplicate identical shingle sets, keeping the document with the smallest id.
2. Filter out sets that share too few of their smallest hashes with other sets to have a match.
3. Sort the remaining sets' shingles in one global order, rarest first. Similar sets share a shingle
   in their prefixes, so both are assigned to that shingle's group (prefix filtering).
4. Self-join each group using a prefix tree. Large groups are split into tiles that each include the
   most central set. Sets connected to it form one component; only the rest probe the other tiles.
5. When counting links, core sets (those close to their component's consensus shingles) all match
   one another and need no probing. Non-core sets probe every tile of their groups.

No step drops a link that would change a component or a count, or materializes all pairs in a
component.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptrail.llm import blocks as B
from cliptrail.llm.prefix_tree import PrefixTree
from cliptrail.llm.tables import (
    ROW_KEY,
    join_sparse,
    row_key,
    save,
    temporary_tables,
    utf8,
)
from cliptrail.operators.components import connected_components
from cliptrail.operators.joins import join_skewed

Batches = Iterator[pa.RecordBatch]

TILE_SHINGLES = 500_000
_TILE_KEYS = ["group", "tile", "batch"]
_SUMMARY_SCHEMA = (
    "doc_id long, id_hash long, text_hash long, size long, digest binary,"
    " front array<long>, spare long"
)


def cluster_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    tile_sets: int = 256,
    count_links: bool = False,
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `copy_of` and `component_id`.

    Each text becomes a set of 64-bit hashes of its shingles of `words` words, with A-Z lowercased;
    a shorter text is a single shingle. Two sets are linked if their Jaccard similarity is at least
    `threshold`, compared using integer arithmetic. `component_id` is the smallest id in the
    connected component, and `copy_of` is the smallest id with an identical set.

    `count_links` adds `n_links`, the exact number of other documents linked to this one. Identical
    sets, and near duplicates within half the allowed distance of their component's consensus, are
    counted in aggregate in linear time. Each more distant set is compared with its whole component.

    Null texts and texts without words have an empty set and no links. For duplicate ids, the row
    with the largest set is used. A null id has no links and no component.
    Ids must be integers or integer strings; anything else raises an error.
    Long texts are not truncated, empty input gives empty output, and other columns are ignored.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words must be positive, and the threshold above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(F.col("doc_id").cast("long"), *row_key(), utf8("text"))
    with temporary_tables(docs.sparkSession) as keep:
        summaries = keep(
            texts.mapInArrow(
                partial(_summarize_sets, words=words, ratio=ratio), _SUMMARY_SCHEMA
            ).withColumn("row", F.monotonically_increasing_id())
        )
        documents = keep(_mark_exact_duplicates(summaries))
        candidates = keep(_filter_candidates(documents, summaries))
        sets = keep(
            join_sparse(texts, candidates, ROW_KEY, "semi")
            .dropDuplicates(ROW_KEY)
            .mapInArrow(
                partial(_emit_shingle_sets, words=words),
                "doc_id long, shingles array<long>",
            )
        )
        ordered_sets = keep(_order_shingles_by_frequency(sets, candidates, ratio))
        members = keep(_assign_tiles(ordered_sets, ratio, tile_sets))
        edges = _find_spanning_edges(ordered_sets, members, ratio, keep)
        roots = connected_components(edges, "doc_id", "least").toDF("copy_of", "root")
        components = join_skewed(documents, roots, ["copy_of"], "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "copy_of").alias("component_id"),
            "copy_of",
        )
        if count_links:
            components = keep(components)
            link_counts = keep(
                _count_similar_documents(components, ordered_sets, members, ratio, keep)
            )
            components = join_skewed(
                components, link_counts, ["copy_of"], "left"
            ).select(
                *components.columns, F.coalesce("n_links", F.lit(0)).alias("n_links")
            )
        return save(components)


def _mark_exact_duplicates(summaries: DataFrame) -> DataFrame:
    largest_set = F.max(F.struct("size", "digest", *ROW_KEY, "spare", "row")).alias(
        "facts"
    )
    documents = summaries.groupBy("doc_id").agg(largest_set).select("doc_id", "facts.*")
    canonical_ids = documents.groupBy("digest").agg(F.min("doc_id").alias("first"))
    is_linkable = (F.col("size") > 0) & F.col("doc_id").isNotNull()
    return (
        join_skewed(documents, canonical_ids, ["digest"], "left")
        .withColumn(
            "copy_of", F.when(is_linkable, F.col("first")).otherwise(F.col("doc_id"))
        )
        .drop("digest", "first")
    )


def _filter_candidates(documents: DataFrame, summaries: DataFrame) -> DataFrame:
    """Keep distinct sets whose prefix (`front`) has at most `spare` hashes found in no other prefix."""
    canonical_docs = documents.filter(
        (F.col("doc_id") == F.col("copy_of")) & (F.col("size") > 0)
    )
    unshared_counts = (
        summaries.join(canonical_docs, "row", "semi")
        .select("doc_id", F.explode("front").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("sets"), F.min("doc_id").alias("doc_id"))
        .filter(F.col("sets") == 1)
        .groupBy("doc_id")
        .count()
    )
    return (
        canonical_docs.join(unshared_counts, "doc_id", "left")
        .filter(F.coalesce("count", F.lit(0)) <= F.col("spare"))
        .select("doc_id", "size", *ROW_KEY)
    )


def _order_shingles_by_frequency(
    sets: DataFrame, sizes: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return each set's shared shingles in global order, and the groups of its prefix shingles.

    A shingle's group is the smallest id that contains it, so the many shingles shared by near
    duplicates map to only a few groups.
    """
    doc_shingles = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        doc_shingles.groupBy("shingle")
        .agg(F.count("*").alias("sets"), F.min("doc_id").alias("group"))
        .filter(F.col("sets") > 1)
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("sets", "shingle", "group")))
    min_overlap = _ceil_div(F.col("size") * ratio.numerator, ratio.denominator)
    prefix_length = (F.size("path") - min_overlap + 1).cast("int")
    return (
        join_skewed(doc_shingles, shared_shingles, ["shingle"])
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(sorted_shingles.alias("path"), F.sum("sets").alias("support"))
        .join(sizes, "doc_id")
        .filter(prefix_length > 0)
        .select(
            "doc_id",
            "size",
            F.size("path").cast("long").alias("shared"),
            (F.col("support") / F.col("size")).alias("centrality"),
            F.col("path.sets").alias("frequencies"),
            F.col("path.shingle").alias("shingles"),
            F.array_distinct(F.slice("path.group", 1, prefix_length)).alias("groups"),
        )
    )


def _assign_tiles(
    ordered_sets: DataFrame, ratio: Fraction, tile_sets: int
) -> DataFrame:
    """Assign each group member to a tile and compute its `load` as a fraction of tile capacity."""
    load = F.greatest(F.col("shared") / TILE_SHINGLES, F.lit(1 / tile_sets))
    group = F.explode("groups").alias("group")
    members = ordered_sets.select(
        "doc_id", "size", "shared", "centrality", load.alias("load"), group
    )
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("sets"),
        F.min("size").alias("smallest"),
        F.ceil(F.sum("load")).alias("tiles"),
        F.max(F.struct("centrality", "doc_id"))["doc_id"].alias("centre"),
    )
    numer, denom = ratio.as_integer_ratio()
    can_match = (
        F.col("shared") * (numer + denom) >= (F.col("size") + F.col("smallest")) * numer
    )
    return (
        join_skewed(members, group_stats.filter(F.col("sets") > 1), ["group"])
        .filter(can_match)
        .select(
            "doc_id",
            "group",
            "load",
            "tiles",
            _hash_bucket("tiles").alias("tile"),
            (F.col("doc_id") == F.col("centre")).alias("central"),
        )
    )


def _find_spanning_edges(
    ordered_sets: DataFrame, members: DataFrame, ratio: Fraction, keep: Callable
) -> DataFrame:
    """Return (doc_id, least) edges with the same connected components as the full similarity graph."""
    sets = ordered_sets.select("doc_id", "size", "frequencies", "shingles")

    def join_tiles(assignments: DataFrame) -> DataFrame:
        assignments = assignments.select(
            "doc_id", *_TILE_KEYS, "central", "stored", "probes"
        )
        return _in_tiles(assignments, sets).mapInArrow(
            partial(_join_tiles, ratio=ratio),
            "doc_id long, group long, least long, core boolean",
        )

    tiles = F.when(F.col("central"), _all_buckets("tiles")).otherwise(F.array("tile"))
    self_join_cols = {"batch": F.lit(0), "stored": F.lit(True), "probes": F.lit(True)}
    edges = keep(
        join_tiles(
            members.withColumn("tile", F.explode(tiles)).withColumns(self_join_cols)
        )
    )
    multi_tile_members = members.filter(F.col("tiles") > 1)
    unresolved = keep(
        multi_tile_members.join(
            edges.filter(~F.col("core")), ["doc_id", "group"], "semi"
        )
    )
    if not unresolved.isEmpty():
        routed = _route_probes_to_tiles(
            multi_tile_members,
            unresolved,
            F.array_remove(_all_buckets("tiles"), F.col("tile")),
        )
        edges = edges.unionByName(
            join_tiles(routed.withColumn("probes", ~F.col("stored")))
        )
    return edges.select("doc_id", "least").distinct()


def _route_probes_to_tiles(
    members: DataFrame, probes: DataFrame, tiles: Column
) -> DataFrame:
    """Assign batches of `probes` to `tiles`, replicating their groups' `members` for each batch."""
    batch_counts = probes.groupBy("group").agg(F.ceil(F.sum("load")).alias("batches"))
    build_side = (
        join_skewed(members, batch_counts, ["group"])
        .withColumn("batch", F.explode(_all_buckets("batches")))
        .withColumn("stored", F.lit(True))
    )
    probe_side = (
        join_skewed(probes, batch_counts, ["group"])
        .withColumn("tile", F.explode(tiles))
        .withColumns({"batch": _hash_bucket("batches"), "stored": F.lit(False)})
    )
    return build_side.unionByName(probe_side)


def _count_similar_documents(
    components: DataFrame,
    ordered_sets: DataFrame,
    members: DataFrame,
    ratio: Fraction,
    keep: Callable,
) -> DataFrame:
    """Return (copy_of, n_links), counting a set's own duplicates plus all copies of its matches."""
    by_canonical_id = components.groupBy(
        F.col("copy_of").alias("doc_id"), "component_id"
    )
    copies = keep(by_canonical_id.agg(F.count("*").alias("copies")))
    linked_sets = keep(_mark_cores(ordered_sets, copies, ratio))
    core_sets = linked_sets.filter("core")
    core_totals = core_sets.groupBy("component_id").agg(F.sum("copies").alias("total"))
    core_counts = join_skewed(core_sets, core_totals, ["component_id"]).selectExpr(
        "doc_id", "total - copies"
    )
    members = members.join(linked_sets.drop("component_id"), "doc_id")
    assignments = _route_probes_to_tiles(
        members, members.filter("NOT core"), _all_buckets("tiles")
    )
    tile_counts = _in_tiles(
        assignments.select("doc_id", *_TILE_KEYS, "stored", "copies", "core"),
        ordered_sets.drop("shared", "centrality"),
    ).mapInArrow(
        partial(_count_matches_in_tiles, ratio=ratio), "doc_id long, links long"
    )
    return (
        tile_counts.union(core_counts)
        .union(copies.select("doc_id", F.col("copies") - 1))
        .groupBy(F.col("doc_id").alias("copy_of"))
        .agg(F.sum("links").alias("n_links"))
    )


def _mark_cores(
    ordered_sets: DataFrame, copies: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the sets that have a match, flagging those in their component's `core`.

    Two sets containing a and b of a component's u consensus shingles overlap by at least a + b - u.
    A set is in the core if it satisfies its half of that bound, so any two core sets match.
    """
    centre_id = F.max(F.struct("centrality", "doc_id"))["doc_id"].alias("doc_id")
    centres = (
        ordered_sets.join(copies, "doc_id")
        .groupBy("component_id")
        .agg(centre_id, F.count("*").alias("sets"))
        .filter(F.col("sets") > 1)
    )
    consensus = F.filter(
        "shingles", lambda _, i: 2 * F.col("frequencies")[i] > F.col("sets")
    )
    consensus_sets = ordered_sets.join(centres, "doc_id").select(
        "component_id", consensus.alias("usual")
    )
    numer, denom = ratio.as_integer_ratio()
    overlap = F.size(F.array_intersect("shingles", "usual")).cast("long")
    is_core = (2 * overlap - F.size("usual")) * (numer + denom) >= 2 * F.col(
        "size"
    ) * numer
    return join_skewed(
        ordered_sets.join(copies, "doc_id"), consensus_sets, ["component_id"]
    ).select("doc_id", "component_id", "copies", is_core.alias("core"))


def _in_tiles(seats: DataFrame, sets: DataFrame) -> DataFrame:
    return (
        seats.join(sets, "doc_id")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "doc_id")
    )


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend + divisor - 1, F.lit(divisor))


def _hash_bucket(choices: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), choices)


def _all_buckets(choices: str) -> Column:
    return F.sequence(F.lit(0), F.col(choices) - 1)


def _shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    tokens = B.Words.of(texts, B.WHITESPACE_WORD_PATTERN)
    hashes = tokens.hashes()
    shingles = B.rolling_hashes(hashes, words).view(np.int64)

    def build_set(start: int, end: int) -> np.ndarray:
        if end - start >= words:
            return B.distinct(shingles[start : end - words + 1])
        whole_text_hash = (
            [xxhash.xxh3_64_intdigest(hashes[start:end])] if end > start else []
        )
        return np.array(whole_text_hash, np.uint64).view(np.int64)

    return [build_set(start, end) for start, end in pairwise(tokens.bounds.tolist())]


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return B.list_column(
        np.concatenate(sets), B.lengths_to_bounds([len(hashes) for hashes in sets])
    )


def _summarize_sets(batches: Batches, words: int, ratio: Fraction) -> Batches:
    """Yield each set's size, digest, prefix of smallest hashes (`front`) and unshared limit (`spare`).

    A matching set lacks at most `size - min_overlap` elements, so a prefix longer than that by
    `margin` contains the first `margin` common elements. The matching set has at least `min_overlap`
    elements, so its own prefix contains at least the first `margin(min_overlap)` of them.
    """

    def margin(size: np.ndarray) -> np.ndarray:
        return size // 16 + 2

    for block in B.blocks(batches):
        sets = _shingle_sets(block["text"], words)
        size = np.array([len(hashes) for hashes in sets], np.int64)
        min_overlap = -(-size * ratio.numerator // ratio.denominator)
        prefix_lengths = np.minimum(size, size - min_overlap + margin(size))
        summary = {
            "size": size,
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "front": _to_list_array(
                [hashes[:n] for hashes, n in zip(sets, prefix_lengths, strict=True)]
            ),
            "spare": prefix_lengths - np.minimum(min_overlap, margin(min_overlap)),
        }
        yield pa.record_batch(
            {name: block[name] for name in ("doc_id", *ROW_KEY)} | summary
        )


def _emit_shingle_sets(batches: Batches, words: int) -> Batches:
    for block in B.blocks(batches):
        sets = _to_list_array(_shingle_sets(block["text"], words))
        yield pa.record_batch({"doc_id": block["doc_id"], "shingles": sets})


def _join_tiles(batches: Batches, ratio: Fraction) -> Batches:
    """Yield the smallest id in each row's tile-local component and whether it contains the centre."""
    for rows in B.align_batches_to_groups(batches, _TILE_KEYS):
        is_central = _column_to_numpy(rows, "central")
        is_probe = _column_to_numpy(rows, "probes")
        roots = np.empty(len(rows), np.int64)
        for start, stop, tree in _iter_tile_trees(rows):
            for probe in np.flatnonzero(is_probe[start:stop]).tolist():
                tree.link(probe, ratio)
            roots[start:stop] = [start + tree.class_of(i) for i in range(stop - start)]
        result = {
            "least": rows["doc_id"].take(roots),
            "core": np.isin(roots, roots[is_central]),
        }
        yield pa.record_batch(
            {"doc_id": rows["doc_id"], "group": rows["group"]} | result
        )


def _count_matches_in_tiles(batches: Batches, ratio: Fraction) -> Batches:
    """Count matches within a tile for each probe and each stored core set, weighted by `copies`.

    Two sets may share several groups, so a pair is counted only in the one with the smallest id.
    """
    for rows in B.align_batches_to_groups(batches, _TILE_KEYS):
        ids, copies = (rows[name].to_numpy() for name in ("doc_id", "copies"))
        is_probe = ~_column_to_numpy(rows, "stored")
        is_core = _column_to_numpy(rows, "core")
        link_counts = np.zeros(len(rows), np.int64)
        for start, stop, tree in _iter_tile_trees(rows):
            lower_groups = _lower_group_bitmaps(rows.slice(start, stop - start))
            for stored, probes in tree.partners(
                np.flatnonzero(is_probe[start:stop]), ratio
            ):
                is_lowest_group = ~(lower_groups[probes] & lower_groups[stored]).any(
                    axis=1
                )
                stored, probes = start + stored, start + probes
                probes = probes[is_lowest_group & (ids[probes] != ids[stored])]
                link_counts[probes] += copies[stored]
                link_counts[stored] += is_core[stored] * copies[probes].sum()
        yield pa.record_batch({"doc_id": rows["doc_id"], "links": link_counts}).filter(
            link_counts > 0
        )


def _lower_group_bitmaps(tile: pa.RecordBatch) -> np.ndarray:
    """Return a bitmap per row of its groups with a smaller id than the tile's group."""
    groups = tile["groups"].flatten().to_numpy()
    row_indices = pc.list_parent_indices(tile["groups"])
    is_lower = groups < tile["group"][0].as_py()
    group_ids, col_indices = np.unique(groups[is_lower], return_inverse=True)
    membership = np.zeros((len(tile), len(group_ids)), bool)
    membership[row_indices.to_numpy()[is_lower], col_indices] = True
    return np.packbits(membership, axis=1)


def _iter_tile_trees(rows: pa.RecordBatch) -> Iterator[tuple[int, int, PrefixTree]]:
    """Yield each tile's start and stop row offsets and a prefix tree of its stored sets."""
    bounds = B.lengths_to_bounds(pc.list_value_length(rows["shingles"]).to_numpy())
    shingles, frequencies = (
        rows[n].flatten().to_numpy() for n in ("shingles", "frequencies")
    )
    sizes = rows["size"].to_pylist()
    is_stored = _column_to_numpy(rows, "stored")
    for start, stop in pairwise(
        B.run_bounds(*(rows[key].to_numpy() for key in _TILE_KEYS)).tolist()
    ):
        row_slice = slice(start, stop)
        shingle_slice = slice(bounds[start], bounds[stop])
        ranks = _ranks(shingles[shingle_slice], frequencies[shingle_slice])
        paths = np.split(ranks, bounds[start + 1 : stop] - bounds[start])
        yield start, stop, PrefixTree(
            paths, sizes[row_slice], np.flatnonzero(is_stored[row_slice]).tolist()
        )


def _column_to_numpy(rows: pa.RecordBatch, name: str) -> np.ndarray:
    return rows[name].to_numpy(zero_copy_only=False)


def _ranks(shingles: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Return zero-based dense ranks of a tile's shingles in global order: by frequency, then hash."""
    order = np.lexsort((shingles, frequencies))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = B.owners(B.run_bounds(shingles[order]))
    return ranks
