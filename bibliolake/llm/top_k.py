"""Exact top-k inner product search using Three-Phase Uniform Threshold (Cao and Wang, 2004).

Candidates are split into tiles and dimensions into a few slices. For a given query, each slice of
each tile forms a *list* of partial scores, and a candidate's score is the sum of its partial
scores.

1. Take the top k entries of every list and score those candidates. The k-th best score overall is
   the query's *cutoff*. Summing the k-th entries of a tile's lists gives an upper bound on the
   tile's remaining scores.
2. Broadcast the cutoffs and join them to those bounds. A tile is rescanned only if its bound beats
   a query's cutoff. The rescan takes all list entries at or above a uniform threshold, which gives
   an upper bound on each candidate's score.
3. Compute exact integer scores only for candidates whose bound reaches the cutoff, and rank them.

More tiles give a higher cutoff and fewer rescans. In phase 1, each task holds a section of its
candidates in memory and streams the queries from shared storage, so candidates are scanned twice
regardless of the number of queries, and no vectors are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    forall,
    monotonically_increasing_id,
    transform,
    when,
)

from bibliolake.llm.arrays import flatten_lists, find_runs
from bibliolake.llm.columns import column
from bibliolake.llm.workers import ship_library
from bibliolake.operators.ranking import top_n_per_group
from bibliolake.runtime.frames import get_target_parallelism, union_all
from bibliolake.runtime.scratch import (
    create_scratch_dir,
    stage,
    stage_with_count,
    store,
)
from bibliolake.runtime.task_files import located

_BAND_QUERIES, _TILE_CANDIDATES = 512, 2048
_SECTION_BYTES = 32 << 20
_MAX_RESCORE_COMPONENTS = 1 << 21

# Cutoffs (24 bytes each) are broadcast up to this many rows, and shuffled above it.
_MAX_BROADCAST_CUTOFFS = 1 << 21

_INT64_INFO = np.iinfo(np.int64)
_RANK_ORDER = "score DESC, vec_id, row"
_SCORES_SCHEMA = "query bigint, row bigint, vec_id bigint, score bigint"

IndexPairs = tuple[np.ndarray, np.ndarray]


def quantise_vector(vector: Column, scale: int = 1024) -> Column:
    """Quantise each component x to floor(scale * x); return null if any is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    n_slices: int = 2,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

    Ids and components are integers; see `quantise_vector`. Candidates with the query's own id are
    excluded; if fewer than ``k`` remain, all are returned. Ties go to the smaller id. Rows with a
    null id, vector or component are dropped. Shorter vectors are zero-padded, and scores are
    clamped to the int64 range. Duplicate queries produce duplicate results, and duplicate
    candidates are ranked separately. Other columns are ignored; empty input produces no rows.
    """
    if k < 1 or n_slices < 1:
        raise ValueError("k and n_slices must be positive")
    spark = candidates.sparkSession
    ship_library(spark)
    row_id = monotonically_increasing_id()
    queries_dir = f"{create_scratch_dir(spark, 'asked')}/rows"
    deduped_df = (
        _select_valid_vectors(queries, id_col, vector_col)
        .groupBy("vec_id", "vector")
        .count()
    )
    staged_queries_df = store(deduped_df.withColumn("row", row_id), queries_dir)
    staged_candidates_df = stage(
        _select_valid_vectors(candidates, id_col, vector_col).withColumn("row", row_id)
    )

    scan_partition = partial(_collect_section_top_k, queries_dir, k, n_slices)
    first_pass_df = stage(
        staged_candidates_df.mapInArrow(
            scan_partition, f"{_SCORES_SCHEMA}, is_bound boolean"
        )
    )
    scores_df = first_pass_df.where("NOT is_bound").drop("is_bound")
    top_k_df, n_top_k_rows = stage_with_count(
        top_n_per_group(scores_df, ["query"], _RANK_ORDER, k)
    )
    cutoffs_df = top_k_df.where(f"place = {k}").selectExpr(
        "query", "score AS cutoff", "vec_id AS last_id"
    )
    if n_top_k_rows <= k * _MAX_BROADCAST_CUTOFFS:
        cutoffs_df = broadcast(cutoffs_df)
    requests_df = stage(
        first_pass_df.where("is_bound")
        .join(cutoffs_df, "query")
        .where("score > cutoff OR score = cutoff AND vec_id <= last_id")
        .selectExpr(f"row DIV {_TILE_CANDIDATES} AS tile", "query AS row", "cutoff")
        .distinct()
    )
    rescored_df = _ask_again(
        requests_df, staged_queries_df.drop("count"), staged_candidates_df, k, n_slices
    )
    ranked_df = top_n_per_group(
        rescored_df.union(top_k_df.drop("place")).distinct(), ["query"], _RANK_ORDER, k
    )
    query_counts_df = staged_queries_df.selectExpr(
        "row AS query", "vec_id AS query_id", "int(count) AS n_asked"
    )
    return ranked_df.join(query_counts_df, "query").selectExpr(
        "explode(array_repeat(query_id, n_asked)) AS query_id",
        "place AS rank",
        "vec_id",
        "score",
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return df.select(
        column(id_col).cast("long").alias("vec_id"),
        column(vector_col).cast("array<bigint>").alias("vector"),
    ).where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _ask_again(
    requests: DataFrame, asked: DataFrame, stored: DataFrame, k: int, n_slices: int
) -> DataFrame:
    """Run phases 2 and 3, partitioning by tile and sorting its candidates before its queries."""
    tiles_df = stored.withColumn("tile", expr(f"row DIV {_TILE_CANDIDATES}"))
    requested_tiles_df = tiles_df.join(
        stage(requests.select("tile").distinct()), "tile", "left_semi"
    )
    return (
        union_all([requested_tiles_df, requests.join(asked, "row")])
        .repartition(get_target_parallelism(stored.sparkSession), "tile")
        .sortWithinPartitions("tile", col("cutoff").isNotNull())
        .mapInArrow(partial(_collect_top_k_candidates, k, n_slices), _SCORES_SCHEMA)
    )


@dataclass(frozen=True)
class _VectorBlock:
    rows: np.ndarray
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _VectorBlock:
        values, offsets = flatten_lists(batch["vector"])
        lengths = np.diff(offsets)
        matrix = np.zeros((len(batch), lengths.max()), np.int64)
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
        return cls(np.asarray(batch["row"]), np.asarray(batch["vec_id"]), matrix)

    def without_beaten_copies(self, k: int) -> _VectorBlock:
        """Drop duplicate vectors that cannot reach the top ``k``, whichever id a query excludes."""
        first_seen: dict[bytes, int] = {}
        group_ids = [
            first_seen.setdefault(row.tobytes(), i) for i, row in enumerate(self.matrix)
        ]
        unique_pairs, inverse = np.unique(
            np.column_stack([group_ids, self.ids]), axis=0, return_inverse=True
        )
        n_smaller_ids = np.arange(len(unique_pairs)) - np.repeat(
            *find_runs(unique_pairs[:, 0])
        )
        keep_mask = n_smaller_ids[inverse.ravel()] <= k
        return _VectorBlock(
            self.rows[keep_mask], self.ids[keep_mask], self.matrix[keep_mask]
        )


class _TileTopK:
    """Score a block of queries against one tile. Pairs are (query index, candidate index).

    Results are arrays whose four rows correspond to the columns of `_SCORES_SCHEMA`.
    """

    def __init__(self, queries: _VectorBlock, tile: _VectorBlock, n_slices: int):
        self._queries, self._tile = queries, tile
        self._width = min(queries.matrix.shape[1], tile.matrix.shape[1])
        self._exact = queries.matrix[:, : self._width], tile.matrix[:, : self._width]
        left, right = (matrix.astype(np.float64) for matrix in self._exact)
        self._slices = list(
            zip(*(np.array_split(side, n_slices, 1) for side in (left, right)))
        )
        self._is_own = queries.ids[:, None] == tile.ids
        self._reach = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1).max()
        # Upper bound on the floating-point error. Zero for small integers, which are exact.
        self._rounding = (
            self._reach * (self._width + 4) * 2.0**-51 * (self._reach >= 2.0**44)
        )

    def heads(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return scores for candidates in the top ``k`` of any list, and bounds for the rest.

        A query's bound has the highest score and smallest id any remaining candidate could have.
        """
        is_selected = np.zeros_like(self._is_own)
        bounds = self._rounding.copy()
        kth = max(is_selected.shape[1] - k, 0)
        for left, right in self._slices:
            partial_scores = left @ right.T
            partial_scores[self._is_own] = -np.inf
            top_indices = partial_scores.argpartition(kth)[:, kth:]
            np.put_along_axis(is_selected, top_indices, True, axis=1)
            bounds += partial_scores[np.arange(len(partial_scores)), top_indices[:, 0]]
        has_remaining = ~(is_selected | self._is_own).all(axis=1)
        bounds = np.clip(
            np.ceil(bounds[has_remaining]), -(2.0**62), 2.0**62
        ).astype(np.int64)
        bounds[bounds == 2**62] = _INT64_INFO.max
        bound_cols = (
            self._queries.rows[has_remaining],
            self._tile.rows[0],
            self._tile.ids.min(),
            bounds,
        )
        results = self._resolved(np.nonzero(is_selected & ~self._is_own))
        return results, np.array(np.broadcast_arrays(*bound_cols))

    def contenders(self, cutoffs: np.ndarray) -> np.ndarray:
        """Return exact scores for candidates whose upper bound reaches their query's cutoff.

        The threshold is half of the cutoff divided by the number of slices, as the paper
        recommends: a lower threshold gives tighter bounds.
        """
        cutoffs = np.where(cutoffs == _INT64_INFO.min, -np.inf, cutoffs)
        threshold = np.floor(np.minimum(cutoffs, cutoffs / 2) / len(self._slices))[
            :, None
        ]
        upper_bound = sum(
            np.maximum(left @ right.T, threshold) for left, right in self._slices
        )
        may_reach_cutoff = upper_bound >= (cutoffs - self._rounding)[:, None]
        return self._resolved(np.nonzero(may_reach_cutoff & ~self._is_own))

    def _resolved(self, pairs: IndexPairs) -> np.ndarray:
        dtype = np.int64 if self._reach.max() < 2.0**62 else object
        scores = np.empty(len(pairs[0]), np.int64)
        chunk_size = _MAX_RESCORE_COMPONENTS // (self._width + 1) + 1
        for start in range(0, len(scores), chunk_size):
            chunk = slice(start, start + chunk_size)
            left, right = (
                side[rows[chunk]].astype(dtype)
                for side, rows in zip(self._exact, pairs)
            )
            scores[chunk] = np.clip(
                (left * right).sum(axis=1), _INT64_INFO.min, _INT64_INFO.max
            )
        query_idx, candidate_idx = pairs
        key_cols = (
            self._queries.rows[query_idx],
            self._tile.rows[candidate_idx],
            self._tile.ids[candidate_idx],
        )
        return np.array([*key_cols, scores])


def _collect_section_top_k(
    queries_dir: str, k: int, n_slices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's phase 1 top ``k`` per section, and the tile bounds they do not prune."""
    for tiles in _iter_sections(batches, k):
        for queries in _read_query_blocks(queries_dir):
            top_k, bounds = np.empty((4, 0), np.int64), []
            for tile in tiles:
                tile_scores, tile_bounds = _TileTopK(queries, tile, n_slices).heads(k)
                top_k = _top_k_per_query(np.hstack([top_k, tile_scores]), k)
                bounds.append(tile_bounds)
            # A query with a bound always has k results; the k-th score is its local cutoff.
            bounds = np.hstack(bounds)
            local_cutoffs = top_k[3, np.searchsorted(top_k[0], bounds[0], "right") - 1]
            for results, is_bound in (
                (top_k, False),
                (bounds[:, bounds[3] >= local_cutoffs], True),
            ):
                yield _to_record_batch(results).append_column(
                    "is_bound", pa.repeat(is_bound, len(results[0]))
                )


def _iter_sections(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[list[_VectorBlock]]:
    tiles, n_bytes = [], 0
    for batch in batches:
        for start, size in zip(
            *find_runs(np.asarray(batch["row"]) // _TILE_CANDIDATES)
        ):
            tiles.append(
                _VectorBlock.of(batch.slice(start, size)).without_beaten_copies(k)
            )
            n_bytes += tiles[-1].matrix.nbytes + 16 * _TILE_CANDIDATES
            if n_bytes >= _SECTION_BYTES:
                yield tiles
                tiles, n_bytes = [], 0
    if tiles:
        yield tiles


def _read_query_blocks(queries_dir: str) -> Iterator[_VectorBlock]:
    filesystem, folder = located(queries_dir)
    for file in filesystem.get_file_info(fs.FileSelector(folder)):
        if file.extension == "parquet":
            with pq.ParquetFile(file.path, filesystem=filesystem) as reader:
                yield from map(
                    _VectorBlock.of,
                    reader.iter_batches(_BAND_QUERIES, use_threads=False),
                )


def _collect_top_k_candidates(
    k: int, n_slices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = 2 * np.asarray(batch["tile"]) + np.asarray(
                batch["cutoff"].is_valid()
            )
            yield from (
                (keys[offset], batch.slice(offset, size))
                for offset, size in zip(*find_runs(keys))
            )

    for key, group in groupby(iter_keyed_slices(), itemgetter(0)):
        if key % 2 == 0:
            candidates = pa.concat_batches([rows for _, rows in group])
            tile = _VectorBlock.of(candidates).without_beaten_copies(k)
            continue
        for _, requests in group:
            for start in range(0, len(requests), _BAND_QUERIES):
                query_batch = requests.slice(start, _BAND_QUERIES)
                scorer = _TileTopK(_VectorBlock.of(query_batch), tile, n_slices)
                results = scorer.contenders(np.asarray(query_batch["cutoff"]))
                yield _to_record_batch(_top_k_per_query(results, k))


def _top_k_per_query(results: np.ndarray, k: int) -> np.ndarray:
    query, row, vec_id, score = results
    order = np.lexsort((row, vec_id, ~score, query))
    rank = np.arange(len(order)) - np.repeat(*find_runs(query[order]))
    return results[:, order[rank < k]]


def _to_record_batch(results: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(results), ["query", "row", "vec_id", "score"])
