"""Near-duplicate detection with SimHash fingerprints (Charikar, "Similarity Estimation Techniques", 2002)."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lodgemart.functions.columns import unique_column_name
from lodgemart.llm import ragged
from lodgemart.llm.popcount_grid import PopcountGrids, find_spanning_edges
from lodgemart.llm.sidecars import attach_decisions, with_row_address
from lodgemart.llm.tasks import Columns, text_or_empty, with_computed_columns
from lodgemart.llm.words import WHITESPACE, Words
from lodgemart.operators.components import find_connected_components
from lodgemart.operators.joins import lookup_join
from lodgemart.sources.scratch import materialize, temporarily_stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Bit counts are summed in 16-bit lanes, four per uint64, so a batch must stay below 65,536 shingles to avoid overflow.
SHINGLES_PER_BATCH = 2**13


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    words = Words.of(texts, WHITESPACE)
    word_bytes, offsets = ragged.from_strings(words.lowered)
    joined_words = np.insert(
        np.frombuffer(word_bytes, np.uint8), offsets[1:], ord(" ")
    ).tobytes()
    offsets = offsets + np.arange(len(offsets))
    first_words, lengths, shingle_counts = words.windows(shingle_words)
    starts = offsets[first_words]
    ends = offsets[first_words + lengths] - 1
    row_ids = ragged.row_indices(shingle_counts)

    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(starts), SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + SHINGLES_PER_BATCH)
        shingles = [
            joined_words[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
        )
        lanes = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .astype(np.uint16)
            .reshape(-1, 64)
        )
        run_starts = np.flatnonzero(ragged.run_start_mask(row_ids[batch]))
        bit_counts[row_ids[batch][run_starts]] += np.add.reduceat(
            lanes.view(np.uint64), run_starts
        ).view(np.uint16)
    return [
        np.packbits(2 * bit_counts > shingle_counts[:, None], bitorder="little").view(
            "<i8"
        )
    ]


def with_fingerprint(
    df: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add `fingerprint`, a long whose bits are those set in more than half of the text's XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than `shingle_words` words
    is treated as one shingle. Null texts and texts without words get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    compute_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(
        df, text_or_empty(text_col), compute_fn, "fingerprint long"
    )


def group_fingerprints(
    df: DataFrame, key: str, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Link fingerprints within Hamming distance `max_distance` and add each component's minimum `key` as `component_id`.

    Identical fingerprints are aggregated before the shuffle, so exact duplicates become a single point in the search.
    """
    spark = df.sparkSession
    fingerprints_df = materialize(df.select(F.col(key).alias("key"), "fingerprint"))
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("key").alias("least"), F.count("*").alias("copies")
    )
    with temporarily_stored(distinct_df, spark) as points_df:
        if max_distance:
            edges_df = find_spanning_edges(
                points_df, PopcountGrids.sized_for(points_df.count(), max_distance)
            )
            roots_df = find_connected_components(
                edges_df, "fingerprint", "linked"
            ).withColumnRenamed("node", "fingerprint")
            points_df = _with_component_stats(points_df, roots_df)
        duplicates_df = materialize(
            points_df.filter("copies > 1").select("fingerprint", "least")
        )
    joined_df = lookup_join(
        fingerprints_df, duplicates_df, ["fingerprint"], spread_by=["key"]
    )
    return joined_df.select(
        F.col("key").alias(key),
        "fingerprint",
        F.coalesce("least", "key").alias("component_id"),
    )


def _with_component_stats(points_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Return the points with `least` and `copies` aggregated per connected component, omitting single-row components."""
    joined_df = points_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components_df = joined_df.groupBy("root").agg(
        F.min("least").alias("least"), F.sum("copies").alias("copies")
    )
    members_df = joined_df.select("fingerprint", "root")
    return lookup_join(
        members_df,
        components_df.filter("copies > 1"),
        ["root"],
        "inner",
        spread_by=["fingerprint"],
    )


def find_near_duplicate_groups(
    df: DataFrame,
    key: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `component_id`, the minimum key in its near-duplicate group.

    Texts without words form one group. Rows with null or duplicate keys are grouped by text like any other
    row. A group with only null keys has a null `component_id`.
    """
    return group_fingerprints(
        with_fingerprint(df.select(key, text_col), text_col, shingle_words),
        key,
        max_distance,
    )


def drop_near_duplicates(
    df: DataFrame,
    key: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the minimum key (nulls last) in each near-duplicate group. Text is never shuffled.

    Ties are broken by the lowest text hash and then by row address, so only one of any identical rows is kept.
    """
    address_col = unique_column_name(df, "address")
    keep_col = unique_column_name(df, "stays")
    addressed_df = with_row_address(df, address_col)
    sort_key = F.struct(
        F.col(key).isNull().alias("is_null"),
        F.col(key).alias("key"),
        F.xxhash64(text_or_empty(text_col)).alias("version"),
        address_col,
    )
    keyed_df = addressed_df.select(sort_key.alias("row"), F.col(text_col).alias("text"))
    groups_df = find_near_duplicate_groups(
        keyed_df, "row", "text", shingle_words, max_distance
    )
    row_address = F.col("row")[address_col]
    canonical_address = F.col("component_id")[address_col]
    decisions_df = groups_df.select(
        row_address.alias(address_col),
        (row_address == canonical_address).alias(keep_col),
    )
    return (
        attach_decisions(addressed_df, decisions_df, address_col)
        .filter(F.col(keep_col))
        .drop(keep_col)
    )
