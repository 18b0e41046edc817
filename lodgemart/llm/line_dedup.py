"""Hash-based deduplication of lines repeated across many documents.

Line hashes are range-partitioned and sorted by hash, document key (descending) and position. The first row for
each hash is therefore the occurrence to keep, and a single streaming pass finds the duplicates. The result is a
run-length encoded bitmap per document; no text is shuffled to compute or apply it.

Range partitioning uses all three sort keys to avoid skew, so even a line that appears in a third of all documents
is spread over many tasks. Hashes at partition boundaries can't be resolved locally and are deferred to a small
final aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lodgemart.functions.columns import unique_column_name
from lodgemart.llm import ragged
from lodgemart.llm.sidecars import left_join_without_shuffle
from lodgemart.llm.tasks import Columns, map_batches, slices_by_size, text_or_empty
from lodgemart.llm.words import WHITESPACE
from lodgemart.operators.joins import lookup_join
from lodgemart.sources.scratch import materialize, temporarily_stored

MIN_CHARS = 40
MIN_DOCUMENTS = 5
# Approximate limit on the rows a task buffers for one hash. Longer runs are deferred to the final aggregation.
MAX_BUFFERED_RUN_ROWS = 50_000

_LINE_SCHEMA = "hash binary, doc {key_type}, version long, n_lines int, position int"


def _hash_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[Columns]:
    for batch in batches:
        for docs in (batch[chunk] for chunk in slices_by_size(batch["text"])):
            lines = pc.split_pattern(docs["text"], "\n")
            counts = lines.value_lengths().to_numpy()
            normalised = pc.ascii_lower(
                pc.ascii_trim(lines.flatten(), WHITESPACE.decode())
            )
            eligible = np.flatnonzero(
                pc.utf8_length(normalised).to_numpy() >= min_chars
            )
            hashes = list(
                map(
                    xxh3_128_digest,
                    normalised.take(eligible).cast(pa.large_binary()).to_pylist(),
                )
            )
            doc_indices = ragged.row_indices(counts)[eligible]
            positions = ragged.concat_ranges(0, counts)[eligible]
            yield hashes, docs["doc"].take(doc_indices), docs["version"].take(
                doc_indices
            ), counts[doc_indices], positions


def _run_start_mask(column: pa.Array) -> np.ndarray:
    return np.append(
        True, pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    )


def _repeats(rows: pa.RecordBatch, min_documents: int) -> pa.RecordBatch:
    """Return the duplicate rows to drop. The input must contain only complete runs of equal hashes."""
    is_run_start = _run_start_mask(rows["hash"])
    doc_rank = np.cumsum(is_run_start | _run_start_mask(rows["doc"]))
    run_ids = np.cumsum(is_run_start) - 1
    first_rank = doc_rank[is_run_start][run_ids]
    last_rank = doc_rank[np.roll(is_run_start, -1)][run_ids]
    return rows.filter(
        (doc_rank > first_rank) & (last_rank - first_rank + 1 >= min_documents)
    )


def _scan_hash_runs(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[Columns]:
    """Yield confirmed duplicates with a null hash, and rows this task can't resolve with their hash intact."""
    buffered, deferred_hash = None, None
    for batch in batches:
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        if buffered is None or len(buffered) > MAX_BUFFERED_RUN_ROWS:
            deferred_hash = rows["hash"][0]
        n_deferred = pc.sum(pc.equal(rows["hash"], deferred_hash)).as_py()
        last_run_start = max(
            n_deferred, np.flatnonzero(_run_start_mask(rows["hash"]))[-1]
        )
        yield rows[:n_deferred].columns
        if n_deferred < last_run_start:
            duplicates = _repeats(rows[n_deferred:last_run_start], min_documents)
            yield pa.nulls(len(duplicates), pa.binary()), *duplicates.columns[1:]
        buffered = rows[last_run_start:]
    if buffered is not None:
        yield buffered.columns


def _text_version(text: str) -> Column:
    """Return a content hash that distinguishes different texts with the same key."""
    return F.xxhash64(text_or_empty(text))


def compute_keep_bitmaps(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Compute the lines to keep, returning a (`doc`, `version`, `keep`) row per document with lines to drop.

    Texts are split on line feeds. Lines are compared by a 128-bit hash after trimming ASCII whitespace and
    lowercasing A-Z. A line of at least `min_chars` code points that appears in at least `min_documents` documents
    is kept only in the document with the largest key, which retains all its occurrences.

    `doc` is the key and `version` is a hash of the text. `keep` is a run-length encoded bitmap of the lines to keep,
    with a zero-based `start` and a `length` per run. Rows with the same key count as one document, but each distinct
    text gets its own bitmap. Rows with a null key are neither counted nor deduplicated.
    """
    spark = docs.sparkSession
    schema = _LINE_SCHEMA.format(key_type=docs.schema[key].dataType.simpleString())
    texts_df = docs.select(
        F.col(key).alias("doc"),
        _text_version(text).alias("version"),
        text_or_empty(text).alias("text"),
    )
    hashed_df = map_batches(
        texts_df.filter("doc IS NOT NULL"),
        partial(_hash_lines, min_chars=min_chars),
        schema,
    )
    sort_keys = ["hash", F.desc("doc"), "position"]
    # Range partitioning reads its input twice, so store the hashes, which are much cheaper to read than the texts.
    with temporarily_stored(
        hashed_df.withColumn("origin", F.spark_partition_id()), spark
    ) as lines_df:
        sorted_df = (
            lines_df.repartitionByRange(*sort_keys, "origin")
            .drop("origin")
            .sortWithinPartitions(*sort_keys)
        )
        scanned_df = map_batches(
            sorted_df, partial(_scan_hash_runs, min_documents=min_documents), schema
        )
        with temporarily_stored(scanned_df, spark) as staged_df:
            duplicates_df = staged_df.filter("hash IS NULL").unionByName(
                _resolve_partial_runs(
                    staged_df.filter("hash IS NOT NULL"), min_documents
                )
            )
            return materialize(_build_bitmaps(duplicates_df))


def _resolve_partial_runs(deferred_df: DataFrame, min_documents: int) -> DataFrame:
    """Return the duplicate rows for hashes that no single task could resolve."""
    hash_docs_df = deferred_df.select("hash", "doc").distinct()
    counts_df = hash_docs_df.groupBy("hash").agg(
        F.max("doc").alias("keeper"), F.count("*").alias("documents")
    )
    repeated_df = materialize(
        counts_df.filter(F.col("documents") >= min_documents).select("hash", "keeper")
    )
    return lookup_join(
        deferred_df,
        repeated_df,
        ["hash"],
        "left_semi",
        condition=F.expr("doc < keeper"),
        spread_by=["doc"],
    )


def _build_bitmaps(duplicates_df: DataFrame) -> DataFrame:
    per_doc_df = duplicates_df.groupBy("doc", "version", "n_lines").agg(
        F.sort_array(F.collect_set("position")).alias("zeros")
    )
    keep_runs = F.zip_with(
        F.array_prepend("zeros", -1),
        F.array_append("zeros", F.col("n_lines")),
        lambda prev_pos, next_pos: F.struct(
            (prev_pos + 1).alias("start"), (next_pos - prev_pos - 1).alias("length")
        ),
    )
    return per_doc_df.select(
        "doc",
        "version",
        F.filter(keep_runs, lambda run: run["length"] > 0).alias("keep"),
    )


def _with_bitmap(
    docs: DataFrame, bitmaps: DataFrame, key: str, text: str, keep_col: str
) -> DataFrame:
    """Left join each text's bitmap as `keep_col`, which is null if the text has no bitmap."""
    version_col = unique_column_name(docs, "version")
    lookup_df = bitmaps.select(
        F.col("doc").alias(key),
        F.col("version").alias(version_col),
        F.col("keep").alias(keep_col),
    )
    return left_join_without_shuffle(
        docs.withColumn(version_col, _text_version(text)), lookup_df, [key, version_col]
    ).drop(version_col)


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Keep the lines selected by `compute_keep_bitmaps`, and add `n_lines` (the original count) and `n_dropped`.

    A null or empty text counts as one line and is left unchanged. A text with all lines dropped becomes empty.
    """
    keep_col = unique_column_name(docs, "keep")
    lines_col = unique_column_name(docs, "lines")
    split_df = _with_bitmap(docs, bitmaps, key, text, keep_col).withColumn(
        lines_col, F.split(text_or_empty(text), "\n")
    )
    kept_lines = F.flatten(
        F.transform(
            keep_col, lambda run: F.slice(lines_col, run["start"] + 1, run["length"])
        )
    )
    n_lines = F.size(lines_col).cast("long")
    n_kept = F.aggregate(keep_col, F.lit(0), lambda acc, run: acc + run["length"])
    output_columns = {
        text: F.coalesce(F.array_join(kept_lines, "\n"), F.col(text)),
        "n_lines": n_lines,
        "n_dropped": n_lines - F.coalesce(n_kept, n_lines),
    }
    return split_df.withColumns(output_columns).drop(keep_col, lines_col)
