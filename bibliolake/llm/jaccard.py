"""Exact Jaccard self-join on word n-grams, and clustering of the near-duplicates it finds.

Each document is represented as a set of shingles sorted in one global order. Spark groups the
candidate sets into tiles of bounded size, and `prefix_tree` then joins each tile.

1. *Statistics.* One scan computes the size and digest of every set and counts recurring shingles.
   Identical sets are deduplicated into one equivalence class, represented by its smallest id.
2. *Prefix filtering.* Similar sets must share several prefix tokens. A second scan shuffles only
   the prefixes, a quarter of the tokens, and most documents share too few to be candidates.
3. *Blocking.* Each shared token is assigned to the block of the smallest id that contains it.
   Near-duplicates share hundreds of tokens but only a few blocks, and a set skips blocks that it
   matches on only a few incidental tokens, so the full set is shuffled only once or twice. A pair
   is counted in the block of the first common token that neither set skipped. Large blocks are
   split into tiles.
4. *Clustering.* Each tile emits a link count and a local component per set, rather than pairs.

Counting links requires every tile of a block. Clustering alone can prune tiles whose sets are
already connected: adjacent chunks are joined first, and then only the sets outside a block's
largest component are compared with the rest. One huge near-duplicate cluster then takes linear work.

Shingles are compared by 59-bit hashes. For two texts of 20,000 words, the probability that a
collision overcounts their overlap by one is one in a billion.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    least,
    max_by,
    sequence,
    struct,
    when,
)

from bibliolake.graph.components import connected_components
from bibliolake.llm.arrays import (
    to_list_array,
    slice_by_size,
    flatten_lists,
    lengths_to_offsets,
    find_runs,
)
from bibliolake.llm.columns import (
    column,
    unique_column_name,
    prefilter_by_keys,
    clean_text_col,
)
from bibliolake.llm.prefix_tree import find_similar_sets
from bibliolake.llm.shingles import (
    HASH_MASK,
    SortedSets,
    ShingleIndex,
    ShingleOrder,
    build_shingle_sets,
)
from bibliolake.llm.workers import make_arrow_udf, ship_library
from bibliolake.operators.skew import lookup
from bibliolake.runtime.frames import shuffle_partitions
from bibliolake.runtime.scratch import stage, stage_with_count, stage_measured

# Caps the size of the broadcast table of common shingles (24 bytes per shingle).
MAX_COMMON_SHINGLES = 1 << 20

# A tile is a pair of chunks from one block. These are the approximate per-chunk limits.
CHUNK_SETS, CHUNK_SHINGLES = 2048, 1 << 20

# Chunks shrink, down to this many sets, when that spreads work over otherwise idle tasks.
_MIN_SETS_PER_CHUNK = 64

# Shingles per counting batch, and the minimum document frequency in a batch for one to be emitted.
_BATCH_SHINGLES, _LEAST_RECURRENCE = 1 << 21, 3

_POSTINGS_PER_BUCKET = 1 << 20


@dataclass(frozen=True)
class _PrefixFilter:
    """Prefix filter: size-n sets with overlap >= a share m of their first n - a + m tokens."""

    threshold: Fraction
    evidence: Fraction

    def lengths(self, sizes: np.ndarray) -> np.ndarray:
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        min_common = -(
            -min_overlap * self.evidence.numerator // self.evidence.denominator
        )
        return sizes - min_overlap + min_common

    def least_common(self, size: str) -> str:
        """Return a SQL expression for m, the minimum number of common prefix tokens."""
        for num, denom in (
            self.threshold.as_integer_ratio(),
            self.evidence.as_integer_ratio(),
        ):
            size = f"(({size} * {num} + {denom - 1}) DIV {denom})"
        return size


def cluster_by_jaccard(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    evidence: float = 1 / 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicate documents by exact Jaccard similarity.

    Returns one row per integer id: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    A document's set holds the distinct ``width``-word shingles of its full text, with A-Z
    lowercased; a shorter text yields one shingle. Two documents are linked if their Jaccard
    similarity is greater than or equal to ``threshold``, and ``component_id`` is the smallest id in
    the connected component. A null or blank text has an empty set and no links. Rows with a null id
    are dropped. Rows with the same id are treated as one document, whose text is chosen by digest.
    Other columns are ignored, and empty input gives an empty result.

    ``evidence`` is the fraction of the required overlap that must occur in the prefixes. It does
    not affect the result; increase it when unrelated documents share many shingles. Disabling
    ``count_links`` omits ``n_links`` and gives the same clusters, much faster if they are huge.
    """
    if not (0 < threshold <= 1 and 0.001 <= evidence <= 1 and width > 0):
        raise ValueError(
            "threshold and evidence must be positive shares, and width positive"
        )
    prefix_filter = _PrefixFilter(
        Fraction(threshold).limit_denominator(10**6),
        Fraction(evidence).limit_denominator(1000),
    )
    ship_library(docs.sparkSession)
    texts = docs.select(
        column(id_col).cast("long").alias("doc_id"),
        clean_text_col(text_col).alias("text"),
    ).where("doc_id IS NOT NULL")

    shingle_stats, metrics = stage_measured(
        texts.mapInArrow(
            lambda batches: _collect_shingle_stats(batches, width),
            "doc_id bigint, n bigint, digest binary, shingle bigint",
        ),
        n_shingles="coalesce(sum(if(shingle IS NULL, n, 0)), 0)",
    )
    set_stats = shingle_stats.where("shingle IS NULL")
    documents = set_stats.groupBy("doc_id").agg(
        F.max("digest").alias("digest"), max_by("n", "digest").alias("n_shingles")
    )
    classes = stage(
        documents.where("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_copies"))
    )
    order = _build_global_order(shingle_stats.where("shingle IS NOT NULL"), width)
    shared_tokens = _find_shared_prefix_tokens(
        texts, order, prefix_filter, metrics["n_shingles"]
    )
    block_assignments = _assign_blocks(shared_tokens, classes, prefix_filter)

    def join_tiles(tile_assignments: DataFrame) -> DataFrame:
        tiles = _tiles(texts, _group_tiles_by_class(tile_assignments, classes), order)
        return tiles.groupBy("block", "low", "high").applyInArrow(
            lambda tile: _join_tile(tile, prefix_filter.threshold),
            "doc_id bigint, root bigint, n_links bigint",
        )

    if count_links:
        components = _merge_tile_components(
            join_tiles(_assign_tiles(block_assignments, "0", "n_chunks - 1"))
        )
    else:
        components = _find_components_with_pruning(block_assignments, join_tiles)
    linked_classes = (
        classes.join(components, "doc_id", "left")
        .where("n_copies > 1 OR n_links > 0")
        .selectExpr(
            "digest",
            "coalesce(component, doc_id) AS component",
            "n_copies - 1 + coalesce(n_links, 0) AS n_links",
        )
    )
    clusters = lookup(
        documents, linked_classes, "digest", "left", set_stats
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the document with the smallest id in each `cluster_by_jaccard` cluster.

    Rows are returned unchanged. Rows with a null id or no words are kept. Rows with the same id are
    kept or dropped together.
    """
    duplicate_id_col = unique_column_name(docs, "dropped")
    duplicate_ids = stage(
        cluster_by_jaccard(
            docs, threshold, width, id_col=id_col, text_col=text_col, count_links=False
        )
        .where("doc_id != component_id")
        .select(col("doc_id").alias(duplicate_id_col))
    )
    is_duplicate = column(id_col).cast("long") == col(duplicate_id_col)
    return docs.join(duplicate_ids.hint("shuffle_hash"), is_duplicate, "left_anti")


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, SortedSets]]:
    """Yield a partition's document ids and shingle sets, about two million shingles at a time."""
    buffer: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def flush() -> tuple[np.ndarray, SortedSets]:
        ids, values, sizes = map(np.concatenate, zip(*buffer))
        buffer.clear()
        return ids, SortedSets(values, lengths_to_offsets(sizes))

    for batch in batches:
        for rows in slice_by_size(batch["text"]):
            sets = build_shingle_sets(batch["text"][rows], width)
            buffer.append((np.array(batch["doc_id"][rows]), sets.values, sets.sizes))
            if (
                sum(len(ids) + len(values) for ids, values, _ in buffer)
                >= _BATCH_SHINGLES
            ):
                yield flush()
    if buffer:
        yield flush()


def _collect_shingle_stats(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size and digest, and each recurring shingle's count and minimum id."""
    for ids, sets in _iter_shingle_batches(batches, width):
        null_shingles = pa.nulls(len(ids), pa.int64())
        yield pa.record_batch(
            {
                "doc_id": ids,
                "n": sets.sizes,
                "digest": sets.digests(),
                "shingle": null_shingles,
            }
        )
        sorted_hashes = np.sort(sets.values)
        lag = _LEAST_RECURRENCE - 1
        recurring = np.unique(
            sorted_hashes[lag:][sorted_hashes[lag:] == sorted_hashes[:-lag]]
        )
        positions, rows = ShingleIndex(recurring).find(sets.values)
        min_ids = np.full(len(recurring), ids.max())
        np.minimum.at(min_ids, rows, np.repeat(ids, sets.sizes)[positions])
        counts = np.bincount(rows)
        null_digests = pa.nulls(len(recurring), pa.binary())
        yield pa.record_batch(
            {
                "doc_id": min_ids,
                "n": counts,
                "digest": null_digests,
                "shingle": recurring,
            }
        )


def _build_global_order(shingle_counts: DataFrame, width: int) -> ShingleOrder:
    """Build the global shingle order, with the most frequent shingles last.

    A histogram determines the frequency cutoff above which the shingles fit in the broadcast table.
    """
    totals = stage(
        shingle_counts.groupBy("shingle")
        .agg(F.sum("n").alias("n"), F.min("doc_id").alias("leader"))
        .withColumn("priority", expr("floor(log2(n)) * 256 + shingle % 256"))
    )
    cumulative_count, priority_cutoff = 0, -1
    for priority, n_shingles in sorted(
        totals.groupBy("priority").count().collect(), reverse=True
    ):
        cumulative_count += n_shingles
        if cumulative_count > MAX_COMMON_SHINGLES:
            priority_cutoff = priority
            break
    common = totals.where(col("priority") > priority_cutoff).drop("priority").toArrow()
    return ShingleOrder(width, *map(np.asarray, common.sort_by("shingle").columns))


def _find_shared_prefix_tokens(
    texts: DataFrame, order: ShingleOrder, prefix_filter: _PrefixFilter, n_shingles: int
) -> DataFrame:
    """Return ``doc_id``, ``token`` and ``block`` for prefix tokens that may be in another prefix.

    Postings are shuffled as one array per task and token bucket. Common tokens need not be
    co-located, since the global order already gives their blocks, so they are salted by document id
    to avoid skewed buckets.
    """
    spark = texts.sparkSession
    order_bc = spark.sparkContext.broadcast(order)
    n_buckets = max(
        prefix_filter.lengths(n_shingles) // _POSTINGS_PER_BUCKET,
        8 * shuffle_partitions(spark),
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _iter_shingle_batches(batches, order_bc.value.width):
            prefixes = order_bc.value.arrange(sets).prefixes(
                prefix_filter.lengths(sets.sizes)
            )
            tokens = prefixes.values
            doc_ids = np.repeat(ids, prefixes.sizes)
            buckets = np.where(tokens > HASH_MASK, tokens ^ doc_ids, tokens) % n_buckets
            by_bucket = np.argsort(
                buckets.astype(np.min_scalar_type(n_buckets)), kind="stable"
            )
            starts, sizes = find_runs(buckets[by_bucket])
            yield pa.record_batch(
                {
                    "bucket": buckets[by_bucket[starts]],
                    "tokens": to_list_array(
                        tokens[by_bucket], lengths_to_offsets(sizes)
                    ),
                    "owners": to_list_array(
                        doc_ids[by_bucket], lengths_to_offsets(sizes)
                    ),
                }
            )

    def match_postings(bucket: pa.Table) -> pa.Table:
        tokens, doc_ids = (
            flatten_lists(bucket[name])[0] for name in ("tokens", "owners")
        )
        by_token = np.argsort(tokens)
        tokens = tokens[by_token]
        doc_ids = doc_ids[by_token]
        starts, sizes = find_runs(tokens)
        blocks = np.minimum.reduceat(doc_ids, starts)
        is_shared = blocks < np.maximum.reduceat(doc_ids, starts)
        common, rows = order_bc.value.index.find(tokens[starts] & HASH_MASK)
        blocks[common], is_shared[common] = order_bc.value.leaders[rows], True
        postings = pa.table(
            {"doc_id": doc_ids, "token": tokens, "block": np.repeat(blocks, sizes)}
        )
        return postings.filter(np.repeat(is_shared, sizes))

    return (
        texts.mapInArrow(
            emit_postings, "bucket bigint, tokens array<bigint>, owners array<bigint>"
        )
        .groupBy("bucket")
        .applyInArrow(match_postings, "doc_id bigint, token bigint, block bigint")
    )


def _assign_blocks(
    shared_tokens: DataFrame, classes: DataFrame, prefix_filter: _PrefixFilter
) -> DataFrame:
    """Assign each class to every ``block`` where it may match, with its ``chunk`` and tokens there.

    If a pair must share m prefix tokens, each side may skip blocks totalling m / 4 tokens. The
    first common token ``skipped`` by neither is then still m / 2 from the end of the shared tokens.
    """
    min_common = expr(prefix_filter.least_common("n_shingles"))
    doc_window = Window.partitionBy("doc_id")
    fewest_tokens_first = doc_window.orderBy(F.size("owned"), desc("block"))
    skipped_tokens = collect_list(when(col("is_light"), col("owned")))
    block_assignments = stage(
        shared_tokens.join(classes.drop("digest").hint("shuffle_hash"), "doc_id")
        .withColumn("from_last", dense_rank().over(doc_window.orderBy(desc("token"))))
        .where(2 * col("from_last") >= min_common)
        .groupBy("doc_id", "block", "n_shingles")
        .agg(collect_set("token").alias("owned"), F.max("from_last").alias("from_last"))
        .withColumn("n_shared", F.max("from_last").over(doc_window))
        .where(col("n_shared") >= min_common)
        .withColumn(
            "is_light",
            4 * F.sum(F.size("owned")).over(fewest_tokens_first) <= min_common,
        )
        .withColumn("skipped", flatten(skipped_tokens.over(doc_window)))
        .where("NOT is_light")
        .select("doc_id", "block", "n_shingles", "owned", "skipped")
    )
    chunk = expr("pmod(xxhash64(doc_id), n_chunks)")
    return lookup(
        block_assignments, _plan_block_chunks(block_assignments), "block"
    ).withColumn("chunk", chunk)


def _assign_tiles(
    block_assignments: DataFrame, first_chunk: str, last_chunk: str
) -> DataFrame:
    """Pair each row with its block's chunks ``first_chunk`` to ``last_chunk`` (SQL expressions)."""
    span = f"bigint({first_chunk}) AS first, bigint({last_chunk}) AS last"
    return block_assignments.selectExpr(
        "doc_id", f"struct(block, chunk, {span}, owned, skipped) AS stop"
    )


def _group_tiles_by_class(tile_assignments: DataFrame, classes: DataFrame) -> DataFrame:
    """Collect each class's tile assignments, so that its text is read and shingled only once."""
    return stage(
        tile_assignments.groupBy("doc_id")
        .agg(collect_list("stop").alias("stops"))
        .join(classes.drop("n_shingles"), "doc_id")
    )


def _plan_block_chunks(block_assignments: DataFrame) -> DataFrame:
    """Compute ``n_chunks`` for each multi-set ``block``, targeting two balanced tiles per task."""
    blocks, metrics = stage_measured(
        block_assignments.groupBy("block")
        .agg(count("*").alias("n_sets"), F.sum("n_shingles").alias("n_shingles"))
        .where("n_sets > 1"),
        n_pairs="coalesce(sum(pow(n_sets, 2) / 2), 0)",
    )
    n_tiles = 2 * shuffle_partitions(block_assignments.sparkSession)
    chunk_size = min(
        max(math.isqrt(int(metrics["n_pairs"]) // n_tiles), _MIN_SETS_PER_CHUNK),
        CHUNK_SETS,
    )
    n_chunks = f"ceil(greatest(n_sets / {chunk_size}, n_shingles / {CHUNK_SHINGLES}))"
    return blocks.selectExpr("block", f"least({n_chunks}, n_sets) AS n_chunks")


def _tiles(texts: DataFrame, itineraries: DataFrame, order: ShingleOrder) -> DataFrame:
    """Replicate each candidate's full shingle set to every tile that it is assigned to."""
    ordered_set_udf = make_arrow_udf(
        texts.sparkSession,
        partial(_build_ordered_sets, order),
        "struct<tokens: array<bigint>, digest: binary>",
    )
    return (
        prefilter_by_keys(texts, itineraries, "doc_id")
        .join(itineraries.hint("shuffle_hash"), "doc_id")
        .withColumn("set", ordered_set_udf(col("text")))
        .where("set.digest = digest")
        .selectExpr("doc_id", "n_copies", "set.tokens", "inline(stops)")
        .withColumn("other", explode(sequence("first", "last")))
        .withColumns(
            {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
        )
        .drop("other", "first", "last")
    )


def _build_ordered_sets(order: ShingleOrder, texts: pa.Array) -> pa.StructArray:
    sets = build_shingle_sets(texts, order.width)
    tokens = to_list_array(order.arrange(sets).values, sets.offsets)
    return pa.StructArray.from_arrays([tokens, sets.digests()], ["tokens", "digest"])


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked set's link count in this tile and its local component's smallest id."""
    chunks = np.asarray(tile["chunk"])
    unique_rows = np.unique(np.asarray(tile["doc_id"]), return_index=True)[1]
    tile = tile.take(unique_rows[np.argsort(chunks[unique_rows], kind="stable")])
    ids, n_copies, chunks, low, high = (
        np.asarray(tile[name])
        for name in ("doc_id", "n_copies", "chunk", "low", "high")
    )
    build_rows = np.flatnonzero(chunks == high)
    probe_rows = np.flatnonzero(chunks == low)
    sets, owned, skipped = (
        SortedSets(*flatten_lists(tile[name]))
        for name in ("tokens", "owned", "skipped")
    )
    roots = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    for row, matches in find_similar_sets(
        sets, build_rows, probe_rows, owned.values, skipped, threshold
    ):
        n_links[matches] += n_copies[row]
        n_links[row] += n_copies[matches].sum()
        linked_roots = np.append(roots[matches], roots[row])
        if linked_roots.min() < linked_roots.max():
            roots[np.isin(roots, linked_roots)] = linked_roots.min()
    return pa.table({"doc_id": ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _merge_tile_components(tile_components: DataFrame) -> DataFrame:
    """Merge per-tile results into ``n_links`` and ``component`` for each linked ``doc_id``.

    Local components are connected only through shared documents, so the remaining graph has one
    node per local component rather than one per document.
    """
    merged = stage(
        tile_components.groupBy("doc_id").agg(
            F.sum("n_links").alias("n_links"),
            F.min("root").alias("node"),
            collect_set("root").alias("roots"),
        )
    )
    edges = merged.selectExpr("node AS source", "explode(roots) AS target")
    return lookup(
        merged.drop("roots"), connected_components(edges), "node", "left"
    ).selectExpr("doc_id", "n_links", "coalesce(component, node) AS component")


def _find_components_with_pruning(
    block_assignments: DataFrame, join_tiles: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find the same components as `_merge_tile_components` over all tiles, pruning redundant ones.

    ``n_links`` only indicates that a document has links; it is not an exact count.
    """
    adjacent_tiles = _assign_tiles(
        block_assignments, "greatest(chunk - 1, 0)", "least(chunk + 1, n_chunks - 1)"
    )
    components = stage(_merge_tile_components(join_tiles(adjacent_tiles)))
    remaining_tiles, n_remaining = stage_with_count(
        _assign_cross_group_tiles(block_assignments, components)
    )
    if not n_remaining:
        return components
    return _merge_tile_components(
        join_tiles(remaining_tiles).unionByName(
            components.withColumnRenamed("component", "root")
        )
    )


def _assign_cross_group_tiles(
    block_assignments: DataFrame, components: DataFrame
) -> DataFrame:
    """Assign tiles covering all pairs in a block, except those within its largest component.

    Sets outside that component go into the first ``n_outer`` chunks. Blocks of one or two chunks
    are skipped, since the adjacent-chunk pass has already compared all their pairs.
    """
    members = stage(
        block_assignments.where("n_chunks > 2")
        .join(components.drop("n_links"), "doc_id", "left")
        .withColumn("component", coalesce("component", "doc_id"))
    )
    outer_share = "1 - least(largest.n_sets / n_sets, largest.n_shingles / n_shingles)"
    multi_component_blocks = (
        members.groupBy("block", "component")
        .agg(count("*").alias("n_sets"), F.sum("n_shingles").alias("n_shingles"))
        .groupBy("block")
        .agg(
            F.max(struct("n_sets", "n_shingles", "component")).alias("largest"),
            F.sum("n_sets").alias("n_sets"),
            F.sum("n_shingles").alias("n_shingles"),
        )
        .where("largest.n_sets < n_sets")
        .selectExpr(
            "block", "largest.component AS largest", f"{outer_share} AS outer_share"
        )
    )
    chunk = "if(component = largest, n_outer + chunk, pmod(xxhash64(doc_id), n_outer))"
    rechunked = (
        lookup(members, multi_component_blocks, "block")
        .withColumn("n_outer", expr("ceil(n_chunks * outer_share)"))
        .withColumn("chunk", expr(chunk))
    )
    return _assign_tiles(
        rechunked, "0", "n_outer - 1 + if(component = largest, 0, n_chunks)"
    )
