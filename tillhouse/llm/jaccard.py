"""Exact Jaccard similarity self-join on word shingles, using signature trees.

A single tree over the whole corpus would prune nothing, because the bitmaps of its upper nodes saturate.
Spark therefore first sorts the sets so that every link (a pair that meets the threshold) falls within a
short range:

1. Deduplicate documents with identical shingle sets into a single set.
2. Filter out sets that have too many unshared shingles to reach the threshold with any other set.
3. Apply the prefix filter (Chaudhuri et al., 2006): similar sets share one of their rarest shingles.
   Sets that are connected in this way form a *block*.
4. In a large block, the sets that are close enough to its most common shingles are provably all linked.
   They form a *clique*, whose links are counted without pairwise comparisons.
5. Sort the sets by block and size, and partition them into *tiles* of bounded weight. Tiles are the root
   nodes of the trees. Spark pairs the tiles that share a block and have compatible size ranges.
6. Traverse each tile pair with `signature_trees` in a task that returns a spanning forest and link
   counts. The linked pairs are never materialised.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    counts_to_offsets,
    readable,
    iter_slice_bounds,
    make_struct_array,
    text_udf,
)
from tillhouse.llm.hashing import build_shingle_sets
from tillhouse.llm.signature_trees import find_similar_pairs
from tillhouse.operators.components import connected_components, build_star_edges
from tillhouse.operators.joins import MAX_BROADCAST_KEYS, lookup_join
from tillhouse.operators.ranking import first_per_group, with_running_totals
from tillhouse.storage.scratch import materialize

THRESHOLD = Fraction(4, 5)
SHINGLE_WORDS = 5
TILE_WEIGHT = 1 << 20
# A set's weight is its shared shingle count plus this overhead, which also bounds the number of sets per tile.
_SET_WEIGHT = 256
# Step 2 samples this multiple of the maximum fraction of unshared shingles that a linked set can have.
_SCREEN_MARGIN = Fraction(3, 2)


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: Fraction = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    count_links: bool = False,
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return each input row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer than `shingle_words`
    words is a single shingle. Two rows are linked if the Jaccard similarity of their shingle sets is at
    least `threshold`, so duplicate rows are linked. Null, empty and blank texts are never linked. A row
    with a null id is clustered, but never supplies the component id. Other columns are ignored.

    `count_links` adds `n_links`, the number of other rows linked to each row. Exact and very close duplicates
    are counted in linear time. Only the less similar members of a group are compared with all the others.
    """
    rows = _assign_clusters(
        documents, threshold, shingle_words, count_links, tile_weight
    )
    component_id = F.coalesce("keeper.doc_id", "doc_id").alias("component_id")
    return rows.select("doc_id", "n_shingles", component_id, *["n_links"] * count_links)


def drop_near_duplicates(
    documents: DataFrame,
    threshold: Fraction = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each `cluster_near_duplicates` cluster, with all its columns.

    If rows tie, only one is kept. Rows with no words are always kept.
    """
    rows = _assign_clusters(
        documents, threshold, shingle_words, False, TILE_WEIGHT
    ).filter("n_shingles > 0")
    is_canonical = F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")) & (
        F.col("text_key") == F.col("keeper.text_key")
    )
    row_counts = rows.groupBy("doc_id", "text_key", is_canonical.alias("stays")).count()
    duplicate_keys = materialize(row_counts.filter("NOT stays OR count > 1"))
    unique_docs = _join_rows(documents, duplicate_keys, "left_anti")
    if duplicate_keys.filter("stays").isEmpty():
        return unique_docs
    return unique_docs.union(
        _join_rows(
            documents, duplicate_keys.filter("stays"), "left_semi"
        ).dropDuplicates(["doc_id", "text"])
    )


def _assign_clusters(
    documents: DataFrame,
    threshold: Fraction,
    shingle_words: int,
    count_links: bool,
    tile_weight: int,
) -> DataFrame:
    """Return each row's `doc_id`, `text_key`, `n_shingles`, `n_links` and `keeper`, its cluster's canonical row key."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    documents = documents.select("doc_id", "text")
    summarize_udf = text_udf(
        lambda texts: _summarize_shingle_sets(texts, shingle_words),
        "n_shingles long, key long, check long",
    )
    rows = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        summarize_udf("text").alias("set"),
    )
    rows = materialize(rows.select("doc_id", "text_key", "set.*"))

    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    )
    sets = rows.filter("n_shingles > 0").groupBy(
        "key", "check", F.col("n_shingles").alias("size")
    )
    sets = sets.agg(first_row.alias("first"), F.count("*").alias("copies"))
    # Materialise before assigning node ids, so that a retried task produces the same ids.
    sets = materialize(
        materialize(sets).withColumn("node", F.monotonically_increasing_id())
    )

    shared = _find_shared_shingles(
        documents,
        _prefilter_sets(documents, sets, threshold, shingle_words),
        threshold,
        shingle_words,
    )
    edges = _find_similarity_edges(
        shared, _blocks(shared, threshold), threshold, count_links, tile_weight
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    sets = sets.join(
        connected_components(edges.select("node", "root")), "node", "left"
    ).join(degrees, "node", "left")
    sets = sets.withColumn("component", F.coalesce("component", "node"))
    sets = lookup_join(
        sets, sets.groupBy("component").agg(F.min("first").alias("keeper")), "component"
    )
    rows = lookup_join(
        rows,
        sets.select("key", "check", "keeper", "copies", "links"),
        ["key", "check"],
        "left",
    )
    return rows.withColumn(
        "n_links", F.expr("coalesce(copies - 1, 0) + coalesce(links, 0)")
    )


def _summarize_shingle_sets(texts: pa.Array, shingle_words: int) -> pa.Array:
    sets = build_shingle_sets(texts, shingle_words)
    key, check = _hash_sets(sets).T
    return make_struct_array(
        n_shingles=np.array([len(shingles) for shingles in sets], np.int64),
        key=key,
        check=check,
    )


def _hash_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Return a 128-bit digest of each set as two int64 values."""
    return np.frombuffer(
        b"".join(xxhash.xxh3_128_digest(shingles) for shingles in sets), np.int64
    ).reshape(-1, 2)


def _to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)
    return pa.ListArray.from_arrays(
        counts_to_offsets([len(shingles) for shingles in sets]), values
    )


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles that a set of `size` must share with any linked set."""
    return F.expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )


def _prefilter_sets(
    documents: DataFrame, sets: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Filter out sets that provably have too many unshared shingles to reach the threshold.

    The shingles in one part of the hash range are enough to rule out most sets, so only those are
    shuffled, truncated to 48 bits. Both optimisations can cause false positives but no false negatives.
    """
    hash_cutoff = np.uint64(min(1, _SCREEN_MARGIN * (1 - threshold)) * (2**64 - 1) // 1)

    def sample_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (batch["text"].cast(pa.string()) for batch in batches):
            for start, end in iter_slice_bounds(texts):
                shingle_sets = build_shingle_sets(texts[start:end], shingle_words)
                samples = [
                    shingles[: shingles.searchsorted(hash_cutoff)]
                    & np.uint64(2**48 - 1)
                    for shingles in shingle_sets
                ]
                yield pa.record_batch(
                    {
                        "key": _hash_sets(shingle_sets)[:, 0],
                        "shingles": _to_list_array(samples),
                    }
                )

    sampled = documents.select(readable("text").alias("text")).mapInArrow(
        sample_shingles, "key long, shingles array<long>"
    )
    keys_by_shingle = sampled.select(
        "key", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    keys_by_shingle = keys_by_shingle.agg(
        F.min("key").alias("key"), F.max("key").alias("last")
    )
    unshared_counts = (
        keys_by_shingle.filter("key = last")
        .groupBy("key")
        .agg(F.count("*").alias("own"))
    )
    # In the rare case of a key collision between two sets, the count is not valid for either.
    unshared_counts = unshared_counts.join(
        sets.groupBy("key").count().filter("count > 1"), "key", "left_anti"
    )
    return sets.join(unshared_counts, "key", "left").filter(
        F.expr("size - coalesce(own, 0)") >= _min_overlap(threshold)
    )


def _find_shared_shingles(
    documents: DataFrame, sets: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return `node`, `size`, `copies` and shared `shingles` (rarest first) for sets that meet the minimum overlap."""
    candidates = materialize(
        sets.select("first.doc_id", "first.text_key", "node", "size", "copies")
    )
    shingles_udf = text_udf(
        lambda texts: _to_list_array(build_shingle_sets(texts, shingle_words)),
        "array<long>",
    )
    full_sets = materialize(
        _join_rows(documents, candidates, "inner").select(
            "node", shingles_udf("text").alias("shingles")
        )
    )
    exploded = full_sets.select("node", F.explode("shingles").alias("shingle"))
    with_counts = lookup_join(
        exploded, exploded.groupBy("shingle").count().filter("count > 1"), "shingle"
    ).repartition("node")
    rarest_first = F.array_distinct(
        F.sort_array(F.collect_list(F.struct("count", "shingle"))).shingle
    )
    shared = with_counts.groupBy("node").agg(rarest_first.alias("shingles"))
    shared = shared.join(candidates.select("node", "size", "copies"), "node")
    shared = shared.withColumn("shared", F.size("shingles"))
    return materialize(shared.filter(F.col("shared") >= _min_overlap(threshold)))


def _join_rows(documents: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Join documents to materialised `rows` on `doc_id` and `text_key`.

    Broadcasts `rows` when it is small enough, to avoid shuffling the text.
    """
    rows = F.broadcast(rows) if rows.count() <= MAX_BROADCAST_KEYS // 2 else rows
    join_condition = documents["doc_id"].eqNullSafe(rows["doc_id"]) & (
        F.xxhash64(documents["text"]) == rows["text_key"]
    )
    return documents.join(rows, join_condition, how)


def _blocks(shared: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `node`, `size`, `weight` and `block` for sets whose prefix overlaps another set's prefix."""
    prefix = F.slice(
        "shingles", 1, (F.col("shared") - _min_overlap(threshold) + 1).cast("int")
    )
    prefixes = shared.select("node", F.explode(prefix).alias("shingle"))
    blocks = connected_components(
        build_star_edges(prefixes, "node", ["shingle"])
    ).withColumnRenamed("component", "block")
    return shared.select(
        "node", "size", (F.col("shared") + _SET_WEIGHT).alias("weight")
    ).join(blocks, "node")


def _find_similarity_edges(
    shared: DataFrame,
    blocks: DataFrame,
    threshold: Fraction,
    count_links: bool,
    tile_weight: int,
) -> DataFrame:
    """Return edges from a `node` to a `root` in its component, each with a partial count of the node's `links`."""
    blocks = materialize(blocks)
    cliques = _cliques(shared, blocks, threshold, tile_weight)
    tiles = _assign_tiles(
        blocks.join(cliques, "node", "left").withColumn("settled", F.isnotnull("root")),
        tile_weight,
    )
    if count_links:
        return cliques.union(
            _traversed(
                shared, tiles, _find_candidate_tile_pairs(tiles, threshold), threshold
            )
        )

    # Comparing adjacent tiles connects nearly all of a large cluster, so those members need not be compared again.
    local_edges = cliques.union(
        _traversed(
            shared,
            tiles,
            _find_candidate_tile_pairs(tiles, threshold, max_distance=1),
            threshold,
        )
    )
    unresolved_blocks = (
        tiles.groupBy("block")
        .agg(F.expr("max(tile) - min(tile) > 1 AND NOT every(settled) AS open"))
        .filter("open")
    )
    if unresolved_blocks.isEmpty():
        return local_edges
    members = lookup_join(tiles, unresolved_blocks, "block", "left_semi")
    members = members.join(
        connected_components(local_edges.select("node", "root")), "node", "left"
    )
    component_sizes = (
        members.dropna(subset="component")
        .groupBy("block", F.col("component").alias("largest"))
        .count()
    )
    members = lookup_join(
        members,
        first_per_group(component_sizes, ["block"], [F.desc("count"), "largest"]),
        "block",
        "left",
    )
    tiles = _assign_tiles(
        members.withColumn("settled", F.expr("coalesce(component = largest, false)")),
        tile_weight,
    )
    return local_edges.union(
        _traversed(
            shared, tiles, _find_candidate_tile_pairs(tiles, threshold), threshold
        )
    )


def _cliques(
    shared: DataFrame, blocks: DataFrame, threshold: Fraction, tile_weight: int
) -> DataFrame:
    """Return `node`, `root` and `links` for sets that provably form a clique, in blocks that exceed `tile_weight`.

    A block's *core* is the shingles found in a majority of its sets, so it is at most twice their mean size.
    Two sets that contain `a` and `b` of the `c` core shingles share at least `a + b - c`. Any set that reaches
    the threshold against itself under this bound therefore reaches it against every other such set.
    """
    block_stats = blocks.groupBy("block").agg(
        F.count("*").alias("members"), F.sum("weight").alias("total")
    )
    members = lookup_join(
        blocks.select("node", "block"),
        block_stats.filter(F.col("total") > tile_weight),
        "block",
    )
    sets = shared.join(members, "node")
    exploded = sets.select("block", "members", F.explode("shingles").alias("shingle"))
    core_shingles = (
        exploded.groupBy("block", "members", "shingle")
        .count()
        .filter("2 * count > members")
    )
    cores = core_shingles.groupBy("block").agg(F.collect_list("shingle").alias("core"))
    overlap = 2 * F.size(F.array_intersect("shingles", "core")).cast("long") - F.size(
        "core"
    )
    in_clique = (
        overlap * threshold.denominator
        >= (2 * F.col("size") - overlap) * threshold.numerator
    )
    clique_members = materialize(
        lookup_join(sets, cores, "block")
        .filter(in_clique)
        .select("block", "node", "copies")
    )
    totals = clique_members.groupBy("block").agg(
        F.min("node").alias("root"), F.sum("copies").alias("all_copies")
    )
    return materialize(
        lookup_join(clique_members, totals, "block").selectExpr(
            "node", "root", "all_copies - copies AS links"
        )
    )


def _assign_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    sort_cols = ["block", "settled", "size", "node"]
    ordered = with_running_totals(
        materialize(members.select(*sort_cols, "weight")),
        [],
        sort_cols,
        sums=["weight"],
    )
    tile_expr = f"(weight_running - weight) div {tile_weight} AS tile"
    return materialize(ordered.selectExpr(*sort_cols, "weight", "position", tile_expr))


def _find_candidate_tile_pairs(
    tiles: DataFrame, threshold: Fraction, max_distance: int | None = None
) -> DataFrame:
    """Return tile pairs `left <= right` that share a block whose sets have compatible sizes and are not all `settled`."""
    tile_stats = tiles.groupBy("block", "tile").agg(
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.bool_and("settled").alias("settled"),
    )
    block_ends = tile_stats.groupBy("block").agg(F.max("tile").alias("last"))
    last_tile = (
        F.col("last")
        if max_distance is None
        else F.least("last", F.col("tile") + max_distance)
    )
    # `settled` sets sort last in their block, so a settled tile is only followed by other settled tiles.
    left_tiles = lookup_join(
        tile_stats.filter("NOT settled"), block_ends, "block"
    ).select(
        "block",
        F.col("tile").alias("left"),
        F.col("smallest").alias("left_smallest"),
        F.col("largest").alias("left_largest"),
        F.explode(F.sequence("tile", last_tile)).alias("tile"),
    )
    max_overlap = F.least("left_largest", "largest")
    min_union = F.greatest("left_smallest", "smallest")
    pairs = left_tiles.join(tile_stats, ["block", "tile"])
    pairs = pairs.filter(
        max_overlap * threshold.denominator >= min_union * threshold.numerator
    )
    return pairs.select("left", F.col("tile").alias("right")).distinct()


def _traversed(
    shared: DataFrame, tiles: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    def traverse_tile_pair(sets: pa.Table) -> pa.Table:
        sets = sets.sort_by("position")
        node, size, copies, tile = (
            sets[name].to_numpy() for name in ("node", "size", "copies", "tile")
        )
        settled = sets["settled"].to_numpy()
        split_index = int(np.searchsorted(tile, tile[-1])) or None
        roots = np.arange(len(sets))
        link_counts = np.zeros(len(sets), np.int64)
        for a, b in find_similar_pairs(
            sets["shingles"].combine_chunks(), size, threshold, split_index
        ):
            is_new = ~(settled[a] & settled[b])
            a, b = a[is_new], b[is_new]
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            _union_components(roots, a, b)
        return pa.table(
            {"node": node, "root": node[roots], "links": link_counts}
        ).filter(link_counts > 0)

    pair_tiles = pairs.select(
        "left",
        "right",
        F.explode(F.array_distinct(F.array("left", "right"))).alias("tile"),
    )
    sets = (
        shared.drop("shared")
        .join(tiles.select("node", "position", "tile", "settled"), "node")
        .join(pair_tiles, "tile")
    )
    # This stage is CPU-heavy per byte, so set the partition count to stop AQE coalescing partitions by size.
    repartitioned = sets.repartition(
        int(shared.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "left",
        "right",
    )
    return materialize(
        repartitioned.groupBy("left", "right").applyInArrow(
            traverse_tile_pair, "node long, root long, links long"
        )
    )


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Apply union-find to the edges between `a` and `b`, setting `roots` in place to each component's minimum index."""
    while (roots_differ := roots[a] != roots[b]).any():
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
