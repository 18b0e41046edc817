"""Exact top-k maximum inner product search, implemented as a k-nearest-neighbour join over Voronoi cells.

This follows Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012).
Queries and data are assigned to their nearest pivots. Per-cell statistics bound the distance from a query to its
k-th neighbour, and a data row is replicated only to the query groups for which it could be within that bound.
Each query searches its own cell first, then only the cells that could still improve its top k.

Inner product is not a distance metric, so the bounds are computed on the unit sphere (Bachrach et al., 2014): data
vectors are divided by the maximum norm and given an extra coordinate for unit length, and queries are normalised.
On the sphere, a smaller distance means a higher score. The scores themselves use the original vectors.

Pruning depends on how clustered the vectors are. In the worst case, every query block is compared with all data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from lodgemart.llm import ragged
from lodgemart.llm.tasks import Columns, ship_package, with_computed_columns
from lodgemart.operators.skew import get_shuffle_partitions
from lodgemart.sources.scratch import materialize

# Cell statistics have one row per pivot, and routing tables have at most one entry per pair of pivots.
MAX_PIVOTS = 1024
SAMPLE_PER_PIVOT = 8
# Approximate limit on vector components for each side of a task and for the pivot sample (32 MB as doubles).
COMPONENTS_AT_ONCE = 2**22
FEWEST_ROWS_PER_TASK = 256
MOST_ROWS_PER_TASK = 65_536
ROWS_PER_BLOCK = 256
SCORES_PER_BATCH = 2**21
# Safety margin added to every bound, well above the rounding error of a distance on the unit sphere.
DISTANCE_TOLERANCE = 1e-6

_NARROW_INTEGERS = {"byte": 2**7, "short": 2**15, "int": 2**31}


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to `width`."""
    values, offsets = ragged.from_lists(vectors)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class _SphereProjection:
    """Reduces inner product search to Euclidean search. A zero query maps to the origin, equidistant from all data."""

    width: int
    largest_norm: float

    def points(self, vectors: pa.Array, are_queries: bool) -> np.ndarray:
        points = _to_padded_matrix(vectors, self.width + 1).astype(np.float64)
        if are_queries:
            norms = np.linalg.norm(points, axis=1, keepdims=True)
            return points / np.where(norms > 0, norms, 1)
        points /= self.largest_norm or 1
        points[:, -1] = np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))
        return points


def _select_valid_vectors(
    rows: DataFrame, key: str, vector: str, number: str
) -> DataFrame:
    typed = rows.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast(f"array<{number}>").alias("vector"),
    )
    return typed.filter(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: (x > -math.inf) & (x < math.inf))
    )


def _compute_vector_stats(rows: DataFrame) -> Row:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    max_exprs = [
        F.max(F.size("vector")).alias("width"),
        F.sqrt(F.max(squared_norm)).alias("norm"),
    ]
    return rows.agg(F.count("*").alias("n"), *max_exprs).first()


def _downcast_vectors(rows: DataFrame, largest_norm: float) -> DataFrame:
    """Cast integer vectors to the narrowest type that fits the largest norm, and therefore every component."""
    element_type = next(
        (name for name, limit in _NARROW_INTEGERS.items() if largest_norm < limit),
        "long",
    )
    return rows.withColumn("vector", F.col("vector").cast(f"array<{element_type}>"))


def _choose_pivots(
    data: DataFrame, projection: _SphereProjection, max_pivots: int
) -> np.ndarray:
    """Select pivots from a sample by farthest-first traversal, so that they cover every cluster."""
    sample = (
        data.orderBy(F.xxhash64("id"))
        .limit(SAMPLE_PER_PIVOT * max_pivots)
        .select("vector")
        .toArrow()
    )
    points = projection.points(sample["vector"].combine_chunks(), are_queries=False)
    pivot_indices = []
    min_distances = np.full(len(points), np.inf)
    while len(pivot_indices) < max_pivots and min_distances.max() > DISTANCE_TOLERANCE:
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _pairwise_distances(points, points[pivot_indices[-1:]])[:, 0]
        )
    return points[pivot_indices]


def _assign_cells(
    rows: DataFrame,
    projection: _SphereProjection,
    pivots: np.ndarray,
    are_queries: bool,
) -> DataFrame:
    """Materialize the rows with their `cell`, `distance` to its pivot, and a salt (`lot`) that also spreads duplicates."""
    broadcast_pivots = rows.sparkSession.sparkContext.broadcast(pivots)

    def find_nearest_pivots(vectors: pa.Array) -> Columns:
        distances = _pairwise_distances(
            projection.points(vectors, are_queries), broadcast_pivots.value
        )
        return distances.argmin(axis=1), distances.min(axis=1)

    batch_size = (
        max(1, projection.width)
        * SCORES_PER_BATCH
        // max(len(pivots), projection.width)
    )
    assigned = with_computed_columns(
        rows,
        F.col("vector"),
        find_nearest_pivots,
        "cell int, distance double",
        batch_size,
    )
    return materialize(
        assigned.withColumn("lot", F.xxhash64(F.monotonically_increasing_id()))
    )


def _collect_cell_stats(rows: DataFrame) -> list[Row]:
    return sorted(
        rows.groupBy("cell")
        .agg(F.count("*").alias("n"), F.max("distance").alias("radius"))
        .collect()
    )


def _collect_landmarks(data: DataFrame, rows_per_cell: int) -> list[Row]:
    """Collect the `rows_per_cell` rows nearest to the pivot in each cell, deduplicated by id."""
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance", "id"))
    nearest = data.select("cell", "distance", "id", rank.alias("place")).filter(
        F.col("place") <= rows_per_cell
    )
    return list({row.id: row for row in sorted(nearest.collect())}.values())


@dataclass(frozen=True)
class _QueryGroup:
    """Query cells routed together. `thresholds` holds, per data cell, a candidate's minimum distance to the pivot."""

    cells: list[int]
    queries: int
    thresholds: np.ndarray


def _group_queries(
    pivot_distances: np.ndarray,
    cells: Sequence[Row],
    landmarks: Sequence[Row],
    k: int,
    size: int,
) -> list[_QueryGroup]:
    """Combine neighbouring query cells into groups of about `size` queries."""
    landmark_cells = [row.cell for row in landmarks]
    landmark_distances = np.array([row.distance for row in landmarks])

    def compute_thresholds(stats: Row) -> np.ndarray:
        # One landmark may be the query itself, so use k + 1 landmarks to bound the distance to the k-th neighbour.
        distances_via_pivots = (
            pivot_distances[stats.cell, landmark_cells] + landmark_distances
        )
        knn_bound = stats.radius + (
            np.partition(distances_via_pivots, k)[k] if len(landmarks) > k else np.inf
        )
        return (
            pivot_distances[stats.cell] - stats.radius - knn_bound - DISTANCE_TOLERANCE
        )

    groups, remaining = [], list(cells)
    while remaining:
        seed_distances = pivot_distances[remaining[0].cell]
        remaining.sort(key=lambda stats: seed_distances[stats.cell])
        n_cells = next(
            ragged.chunk_slices(
                ragged.lengths_to_offsets([stats.n for stats in remaining]), size
            )
        ).stop
        members, remaining = remaining[:n_cells], remaining[n_cells:]
        min_thresholds = np.min(list(map(compute_thresholds, members)), axis=0)
        groups.append(
            _QueryGroup(
                [row.cell for row in members],
                sum(row.n for row in members),
                min_thresholds,
            )
        )
    return groups


def _route(
    queries: DataFrame,
    data: DataFrame,
    groups: Sequence[_QueryGroup],
    queries_per_task: int,
    rows_per_task: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate both sides into tiles so that a query shares exactly one tile with each candidate row of its group."""
    spark = data.sparkSession
    data_cells = _collect_cell_stats(data)
    query_routes, data_routes, first_tile = [], [], 0
    for group in groups:
        candidate_cells = [
            stats
            for stats in data_cells
            if stats.radius >= group.thresholds[stats.cell]
        ]
        n_rows = sum(stats.n for stats in candidate_cells)
        min_data_buckets = min(
            spark.sparkContext.defaultParallelism // len(groups),
            n_rows // FEWEST_ROWS_PER_TASK,
        )
        query_buckets, data_buckets = math.ceil(group.queries / queries_per_task), max(
            math.ceil(n_rows / rows_per_task), min_data_buckets
        )
        query_routes += [
            (cell, -math.inf, first_tile, query_buckets, data_buckets)
            for cell in group.cells
        ]
        data_routes += [
            (
                row.cell,
                group.thresholds[row.cell],
                first_tile,
                query_buckets,
                data_buckets,
            )
            for row in candidate_cells
        ]
        first_tile += query_buckets * data_buckets

    def replicate(
        rows: DataFrame,
        routes: list[tuple],
        own_buckets_col: str,
        other_buckets_col: str,
        tile_offset: Column,
    ) -> DataFrame:
        routing_table = pa.table(
            list(map(list, zip(*routes))),
            ["cell", "threshold", "first_tile", "across", "down"],
        )
        routed = rows.join(
            F.broadcast(spark.createDataFrame(routing_table)), "cell"
        ).filter("distance >= threshold")
        bucket_exprs = {
            "own": F.pmod("lot", own_buckets_col),
            "other": F.explode(F.sequence(F.lit(0), F.col(other_buckets_col) - 1)),
        }
        return routed.withColumns(bucket_exprs).select(
            (F.col("first_tile") + tile_offset).alias("tile"), "cell", "id", "vector"
        )

    return (
        replicate(
            queries, query_routes, "across", "down", F.expr("other * across + own")
        ),
        replicate(data, data_routes, "down", "across", F.expr("own * across + other")),
    )


class _TopKSearch:
    """Tracks the running top k rows for each query in a tile, sorted by descending score."""

    def __init__(
        self,
        query_ids: np.ndarray,
        query_vectors: np.ndarray,
        k: int,
        exclude_self: bool,
    ) -> None:
        self._query_ids = query_ids
        self._asked = query_vectors
        self._k = k
        self._exclude_self = exclude_self
        self._norms = np.linalg.norm(query_vectors, axis=1)
        self._vacant = (
            -np.inf
            if query_vectors.dtype == np.float64
            else -np.iinfo(query_vectors.dtype).max
        )
        self._scores = np.full(
            (len(query_vectors), k), self._vacant, query_vectors.dtype
        )
        self._ids = np.zeros((len(query_vectors), k), np.int64)

    def may_gain(self, block: np.ndarray) -> np.ndarray:
        """Return a mask of queries for which a point in the block's bounding ball could reach the k-th best score."""
        centroid = block.mean(axis=0)
        radius = np.linalg.norm(block - centroid, axis=1).max()
        radius += DISTANCE_TOLERANCE * (radius + np.linalg.norm(centroid))
        return self._asked @ centroid + self._norms * radius >= self._scores[:, -1]

    def compare(
        self, query_mask: np.ndarray, ids: np.ndarray, block: np.ndarray
    ) -> None:
        """Score the queries selected by `query_mask` against a block sorted by ascending id and update their top k."""
        query_indices = np.flatnonzero(query_mask)
        batch_size = SCORES_PER_BATCH // ROWS_PER_BLOCK
        for start in range(0, len(query_indices), batch_size):
            batch_indices = query_indices[start : start + batch_size]
            scores = self._asked[batch_indices] @ block.T
            max_scores = scores.max(axis=1)
            kth_scores = self._scores[batch_indices, -1]
            can_improve = (max_scores > kth_scores) | (
                (max_scores == kth_scores) & (ids[0] < self._ids[batch_indices, -1])
            )
            self._admit(batch_indices[can_improve], ids, scores[can_improve])

    def _admit(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        if self._exclude_self:
            scores[self._query_ids[query_indices, None] == ids] = self._vacant
        top_indices = np.argsort(-scores, kind="stable")[:, : self._k]
        scores = np.hstack(
            [
                self._scores[query_indices],
                np.take_along_axis(scores, top_indices, axis=1),
            ]
        )
        ids = np.hstack([self._ids[query_indices], ids[top_indices]])
        order = np.lexsort((ids, -scores))[:, : self._k]
        self._scores[query_indices], self._ids[query_indices] = (
            np.take_along_axis(values, order, axis=1) for values in (scores, ids)
        )

    def found(self) -> Columns:
        """Return the query id, neighbour id and score of every filled top-k slot."""
        is_filled = self._scores > self._vacant
        return (
            np.repeat(self._query_ids, is_filled.sum(axis=1)),
            self._ids[is_filled],
            self._scores[is_filled],
        )


def _top_k_in_tile(
    queries: pa.Table,
    data: pa.Table,
    k: int,
    width: int,
    exclude_self: bool,
    arithmetic: type,
) -> Columns:
    """Return the top k rows for each query in a tile, breaking ties by ascending id."""
    data = data.sort_by([("cell", "ascending"), ("id", "ascending")])
    query_vectors, data_vectors = (
        _to_padded_matrix(table["vector"].combine_chunks(), width).astype(arithmetic)
        for table in (queries, data)
    )
    query_cells = queries["cell"].to_numpy()
    data_cells = data["cell"].to_numpy()
    ids = data["id"].to_numpy()
    starts = np.union1d(
        np.flatnonzero(ragged.run_start_mask(data_cells)),
        np.arange(0, len(ids), ROWS_PER_BLOCK),
    )
    blocks = list(
        zip(
            data_cells[starts],
            np.split(ids, starts[1:]),
            np.split(data_vectors, starts[1:]),
        )
    )

    search = _TopKSearch(
        queries["id"].to_numpy(), query_vectors, min(k, len(ids)), exclude_self
    )
    for cell, block_ids, block in blocks:
        search.compare(query_cells == cell, block_ids, block)
    for cell, block_ids, block in blocks:
        search.compare((query_cells != cell) & search.may_gain(block), block_ids, block)
    return search.found()


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    exclude_self: bool = True,
    queries_per_task: int = MOST_ROWS_PER_TASK,
    rows_per_task: int = MOST_ROWS_PER_TASK,
) -> DataFrame:
    """Return up to k highest inner products per query as `query_id`, 1-based `rank`, `neighbour_id` and `score`.

    Both inputs need an integer `key` column and an array `vector` column. Ties are broken by ascending id. With
    `exclude_self`, rows with the query's id are skipped. Integer vectors produce exact long scores and raise
    `ValueError` if a score could overflow; other vectors produce doubles.

    Rows are dropped if the id or vector is null, or if the vector has a null or non-finite component. Shorter
    vectors are zero-padded. Duplicate data rows are separate candidates. Queries are deduplicated by id, keeping
    the lexicographically greatest vector.

    Each task gets about `queries_per_task` queries and `rows_per_task` rows, or fewer for high-dimensional vectors
    or large k. Larger tasks reduce replication of the other side; neither setting changes the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = data.sparkSession
    is_integral = all(
        isinstance(df.schema[vector].dataType.elementType, IntegralType)
        for df in (queries, data)
    )
    numeric_type = "long" if is_integral else "double"
    queries = (
        _select_valid_vectors(queries, key, vector, numeric_type)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    data = _select_valid_vectors(data, key, vector, numeric_type)
    query_stats = _compute_vector_stats(queries)
    data_stats = _compute_vector_stats(data)
    if not query_stats.n or not data_stats.n:
        return spark.createDataFrame(
            [], f"query_id long, rank int, neighbour_id long, score {numeric_type}"
        )
    if is_integral and query_stats.norm * data_stats.norm >= 2.0**63 * (
        1 - DISTANCE_TOLERANCE
    ):
        raise ValueError(
            "inner products of these vectors could overflow a long; cast them to doubles"
        )
    # Float64 multiplication is much faster, and is exact for integers while every partial sum stays below 2**53.
    compute_dtype = (
        np.int64
        if is_integral and query_stats.norm * data_stats.norm >= 2.0**52
        else np.float64
    )
    if is_integral:
        queries, data = _downcast_vectors(queries, query_stats.norm), _downcast_vectors(
            data, data_stats.norm
        )

    projection = _SphereProjection(
        max(query_stats.width, data_stats.width), data_stats.norm
    )
    max_rows = max(
        SAMPLE_PER_PIVOT,
        COMPONENTS_AT_ONCE // max(projection.width, min(k, data_stats.n)),
    )
    queries_per_task, rows_per_task = min(queries_per_task, max_rows), min(
        rows_per_task, max_rows
    )
    pivots = _choose_pivots(
        data,
        projection,
        min(math.isqrt(data_stats.n), MAX_PIVOTS, max_rows // SAMPLE_PER_PIVOT),
    )
    queries, data = _assign_cells(queries, projection, pivots, True), _assign_cells(
        data, projection, pivots, False
    )
    landmarks = _collect_landmarks(data, k + 1)
    groups = _group_queries(
        _pairwise_distances(pivots, pivots),
        _collect_cell_stats(queries),
        landmarks,
        k,
        queries_per_task,
    )
    query_tiles, data_tiles = (
        df.repartition(get_shuffle_partitions(df), "tile").groupBy("tile")
        for df in _route(queries, data, groups, queries_per_task, rows_per_task)
    )

    def search_tile(tile_queries: pa.Table, tile_data: pa.Table) -> pa.Table:
        *id_columns, scores = _top_k_in_tile(
            tile_queries, tile_data, k, projection.width, exclude_self, compute_dtype
        )
        scores = scores.astype(np.int64) if is_integral else scores
        return pa.table([*id_columns, scores], ["query_id", "neighbour_id", "score"])

    ship_package(spark)
    candidates = query_tiles.cogroup(data_tiles).applyInArrow(
        search_tile, f"query_id long, neighbour_id long, score {numeric_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbour_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "neighbour_id", "score"
    ).filter(F.col("rank") <= k)
