"""Link near-duplicate 64-bit fingerprints using a grid range join on their segment popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments. Flipping a bit
changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming
distance, and a range join on it has no false negatives.

A single grid over all coordinates would give each cell a hundred thousand neighbours, so the coordinates and
the distance are split across a few grids. If the search radii sum to the maximum distance plus one minus the
number of grids, every matching pair is within the radius in at least one grid. In each grid, a point is assigned
to its home cell (the build side) and replicated to the cells within the radius (the probe side, flagged by
`is_visitor`). The join is symmetric, so only one of each pair of opposite neighbours is probed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.llm import ragged
from lodgemart.llm.tasks import Columns, map_batches
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.skew import get_shuffle_partitions
from lodgemart.sources.scratch import materialize

# Skewed cells are split into tiles of about this many build rows by this many probe rows.
TILE_SIDE = 8192
# Points sampled per tile side to estimate skew. Sampling error affects load balancing but not correctness.
PROBES_PER_TILE_SIDE = 128
ROWS_PER_BATCH = 2**18
PAIRS_PER_BATCH = 2**19
# At distance 4, three grids replicate a point about 24 times and compare 1 in 1,500 random pairs. Two grids
# replicate it about 160 times and compare 1 in 35,000, which is cheaper at this many fingerprints or more.
TWO_GRID_THRESHOLD = 50_000_000


@dataclass(frozen=True)
class PopcountGrids:
    """Grid configuration for the range join. The grid count and segment width don't affect which pairs match."""

    max_distance: int
    count: int = 3
    segment_bits: int = 2

    def __post_init__(self) -> None:
        if self.max_distance < 1 or self.segment_bits not in (2, 4, 8, 16):
            raise ValueError(
                "the distance must be positive, and segments 2, 4, 8 or 16 bits wide"
            )
        if not 1 <= self.count <= min(self.max_distance + 1, 32 // self.segment_bits):
            raise ValueError(
                f"the distance or the segments can't be divided among {self.count} grids"
            )

    @classmethod
    def sized_for(cls, n_fingerprints: int, max_distance: int) -> PopcountGrids:
        """Return grids that balance replication and comparison cost for `n_fingerprints` distinct fingerprints."""
        return cls(
            max_distance,
            min(max_distance + 1, 3 if n_fingerprints < TWO_GRID_THRESHOLD else 2),
        )

    def embed(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the segment popcounts of each fingerprint, with one row per segment."""
        bits = fingerprints.view(np.uint64)
        mask = np.uint64(2**self.segment_bits - 1)
        return np.stack(
            [np.bitwise_count(bits >> shift & mask) for shift in self._shifts]
        ).astype(np.int8)

    def unary(self, fingerprints: np.ndarray) -> np.ndarray:
        """Unary-encode each point as a uint64, so the codes' Hamming distance is the points' Manhattan distance."""
        codes = np.zeros(len(fingerprints), np.uint64)
        for coordinate, shift in zip(self.embed(fingerprints), self._shifts):
            codes |= (
                (np.uint64(1) << coordinate.astype(np.uint64)) - np.uint64(1)
            ) << shift
        return codes

    def placements(self, fingerprints: np.ndarray) -> Iterator[Columns]:
        """Yield cell assignments as `fingerprint`, `cell` and `is_visitor`. Cell IDs are unique across grids."""
        points = self.embed(fingerprints)
        for grid_idx, (axes, radius) in enumerate(self._grids):
            strides = {
                axis: self.count * (self.segment_bits + 1) ** idx
                for idx, axis in enumerate(axes)
            }
            home_cells = grid_idx + sum(
                points[axis].astype(np.int64) * stride
                for axis, stride in strides.items()
            )
            yield fingerprints, home_cells, np.zeros(len(home_cells), bool)
            for offset in _neighbour_offsets(axes, radius):
                in_bounds = np.ones(len(home_cells), bool)
                for axis, delta in offset:
                    in_bounds &= (points[axis] + delta >= 0) & (
                        points[axis] + delta <= self.segment_bits
                    )
                cells = home_cells[in_bounds] + sum(
                    strides[axis] * delta for axis, delta in offset
                )
                yield fingerprints[in_bounds], cells, np.ones(len(cells), bool)

    @property
    def _shifts(self) -> np.ndarray:
        return np.arange(0, 64, self.segment_bits, dtype=np.uint64)

    @cached_property
    def _grids(self) -> list[tuple[range, int]]:
        """The axes and search radius of each grid. Grids with a larger radius get more axes to balance selectivity."""
        radii = [
            len(split) - 1
            for split in np.array_split(range(self.max_distance + 1), self.count)
        ]
        cumulative_weights = ragged.lengths_to_offsets(np.array(radii) + 2)
        bounds = (
            cumulative_weights * (64 // self.segment_bits) // cumulative_weights[-1]
        )
        return [
            (range(start, stop), radius)
            for start, stop, radius in zip(bounds, bounds[1:], radii)
        ]


def _neighbour_offsets(
    axes: range, radius: int, signs: tuple[int, ...] = (1,)
) -> Iterator[tuple[tuple[int, int], ...]]:
    """Yield half a Manhattan ball as (axis, delta) pairs: the zero offset and those with a positive first delta."""
    yield ()
    for idx, axis in enumerate(axes):
        for distance in range(1, radius + 1):
            for rest in _neighbour_offsets(axes[idx + 1 :], radius - distance, (1, -1)):
                yield from (((axis, sign * distance), *rest) for sign in signs)


def find_spanning_edges(
    fingerprints: DataFrame, grids: PopcountGrids, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return (`fingerprint`, `linked`) edges with the same connected components as all pairs within the distance.

    The input must have a `fingerprint` column of distinct longs, and is read more than once. Each task keeps only a
    spanning forest of the pairs it verifies, so the output is linear in the size of a near-duplicate cluster.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (_find_tile_edges(batch, grids) for batch in _rebatch_by_tile(batches))

    tiled_df = _assign_tiles(fingerprints.select("fingerprint"), grids, tile_side)
    partitioned_df = tiled_df.repartition(
        get_shuffle_partitions(tiled_df), "cell", "tile"
    )
    sorted_df = partitioned_df.sortWithinPartitions("cell", "tile", "is_visitor")
    return map_batches(sorted_df, find_edges, "fingerprint long, linked long")


def _assign_cells(fingerprints: DataFrame, grids: PopcountGrids) -> DataFrame:
    def compute_assignments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from grids.placements(batch["fingerprint"].to_numpy())

    return map_batches(
        fingerprints,
        compute_assignments,
        "fingerprint long, cell long, is_visitor boolean",
    )


def _assign_tiles(
    fingerprints: DataFrame, grids: PopcountGrids, tile_side: int
) -> DataFrame:
    """Return cell assignments with a `tile` column, so each build/probe pair in a cell shares exactly one tile."""
    sample_interval = max(1, tile_side // PROBES_PER_TILE_SIDE)
    sample_df = _assign_cells(
        fingerprints.filter(F.pmod(F.hash("fingerprint"), F.lit(sample_interval)) == 0),
        grids,
    )
    is_probe = F.col("is_visitor")
    tile_counts_df = sample_df.groupBy("cell").agg(
        F.ceil(F.count_if(~is_probe) * sample_interval / tile_side).alias("rows"),
        F.ceil(F.count_if(is_probe) * sample_interval / tile_side).alias("columns"),
    )
    skewed_cells_df = materialize(tile_counts_df.filter("rows > 1 OR columns > 1"))
    cells_df = lookup_join(
        _assign_cells(fingerprints, grids),
        skewed_cells_df,
        ["cell"],
        spread_by=["fingerprint"],
    )

    n_rows = F.greatest("rows", F.lit(1))
    n_cols = F.greatest("columns", F.lit(1))
    salt = F.pmod(F.xxhash64("fingerprint"), F.when(is_probe, n_cols).otherwise(n_rows))
    replica_ids = F.sequence(F.lit(0), F.when(is_probe, n_rows).otherwise(n_cols) - 1)
    tile = F.when(is_probe, F.col("other") * n_cols + salt).otherwise(
        salt * n_cols + F.col("other")
    )
    return cells_df.withColumn("other", F.explode(replica_ids)).select(
        "cell", tile.alias("tile"), "is_visitor", "fingerprint"
    )


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(
        ragged.run_start_mask(batch["cell"].to_numpy(), batch["tile"].to_numpy())
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        split_idx = (
            _tile_starts(batch)[-1] if sum(map(len, buffered)) >= ROWS_PER_BATCH else 0
        )
        if split_idx:
            yield pa.concat_batches([*buffered, batch[:split_idx]])
            buffered = []
        buffered.append(batch[split_idx:])
    if buffered:
        yield pa.concat_batches(buffered)


def _find_tile_edges(batch: pa.RecordBatch, grids: PopcountGrids) -> Columns:
    """Compare each tile's probe rows with its build rows, which must come first, and return spanning edges.

    Candidate pairs are pruned by the Manhattan lower bound, then verified by exact Hamming distance.
    """
    nodes, node_ids = np.unique(batch["fingerprint"].to_numpy(), return_inverse=True)
    points = grids.unary(nodes)[node_ids]
    bits = nodes.view(np.uint64)
    is_probe = batch["is_visitor"].to_numpy(zero_copy_only=False)
    starts = _tile_starts(batch)
    probe_rows = np.flatnonzero(is_probe)
    tiles = np.searchsorted(starts, probe_rows, "right") - 1
    build_counts = ragged.row_sums(~is_probe, np.append(starts, len(batch)))[tiles]

    roots = np.arange(len(nodes))
    for chunk in ragged.chunk_slices(
        ragged.lengths_to_offsets(build_counts), PAIRS_PER_BATCH
    ):
        left = np.repeat(probe_rows[chunk], build_counts[chunk])
        right = ragged.concat_ranges(starts[tiles[chunk]], build_counts[chunk])
        is_candidate = (
            np.bitwise_count(points[left] ^ points[right]) <= grids.max_distance
        )
        left = node_ids[left[is_candidate]]
        right = node_ids[right[is_candidate]]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= grids.max_distance
        roots = _union_roots(roots, left[is_match], right[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's components using union-find with path compression, keeping the smaller root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
