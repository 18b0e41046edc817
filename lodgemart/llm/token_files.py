"""Read and write a corpus as a single stream of token ids in Simple-8b encoded files.

A file consists of little-endian 64-bit words, in this order: the concatenated, encoded ids of its documents; the
word offset of each block, plus the end offset; the document keys; a null flag per key; the token offset of each
document, plus the end offset; and a footer. This allows random access to any range of ids.

A folder's `manifest` lists its files with their starting token offsets. It is written last and acts as the commit
marker: a folder with a manifest is complete, and unlisted files are not part of the stream.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.llm import ragged, simple8b, storage
from lodgemart.llm.layout import is_sorted_by, file_split_id
from lodgemart.llm.pretokens import broadcast_tokenizer
from lodgemart.llm.tasks import Columns, map_batches, slices_by_size, text_or_empty
from lodgemart.llm.word_encoder import WordEncoder
from lodgemart.operators.skew import get_shuffle_partitions
from lodgemart.sources.filesystem import FileSystem

MAGIC = b"S8BTOK01"
BLOCK_IDS = 512
# Maximum text slices per file (about 128 MB of text). Bounds the index that the writer keeps in memory.
SLICES_PER_FILE = 64
IDS_PER_BATCH = 2**20

# Footer fields: word count, block count, document count, ids per block, magic bytes.
_FOOTER = struct.Struct("<4q8s")
_WORD_BYTES = 8
_MANIFEST_SCHEMA = "file string, start long, n_ids long, n_docs long"

DocumentBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_file(
    path: str, batches: Iterable[DocumentBatch], block_ids: int = BLOCK_IDS
) -> tuple[int, int]:
    """Write one or more (keys, token ids, document lengths) batches and return the token and document counts."""
    key_chunks = []
    length_chunks = []
    block_word_counts = []
    pending_ids = np.empty(0, np.uint64)
    with storage.new_file(path) as file:

        def write_blocks(ids: np.ndarray) -> None:
            words, words_per_block = simple8b.encode(ids, block_ids)
            file.write(words.astype("<u8"))
            block_word_counts.append(words_per_block)

        for batch_keys, ids, batch_lengths in batches:
            key_chunks.append(batch_keys)
            length_chunks.append(batch_lengths)
            ids = np.concatenate([pending_ids, ids.astype(np.uint64)])
            full_blocks, pending_ids = np.split(ids, [len(ids) - len(ids) % block_ids])
            write_blocks(full_blocks)
        write_blocks(pending_ids)

        keys = pa.concat_arrays(key_chunks)
        block_offsets, doc_offsets = (
            ragged.lengths_to_offsets(np.concatenate(sizes))
            for sizes in (block_word_counts, length_chunks)
        )
        for section in (block_offsets, keys.fill_null(0), keys.is_null(), doc_offsets):
            file.write(np.asarray(section).astype("<i8"))
        file.write(
            _FOOTER.pack(
                block_offsets[-1], len(block_offsets) - 1, len(keys), block_ids, MAGIC
            )
        )
    return int(doc_offsets[-1]), len(keys)


class TokenFile:
    """Random-access reader for an open token file, usable from Spark tasks and data loaders."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer = file.read_at(_FOOTER.size, max(0, file.size() - _FOOTER.size))
        if not footer.endswith(MAGIC):
            raise ValueError("this is not a complete token file")
        n_words, n_blocks, n_docs, self._block_ids, _ = _FOOTER.unpack(footer)
        section_offsets = ragged.lengths_to_offsets(
            [n_blocks + 1, n_docs, n_docs, n_docs + 1]
        )
        index = np.frombuffer(
            file.read_at(section_offsets[-1] * _WORD_BYTES, n_words * _WORD_BYTES),
            "<i8",
        )
        self._block_offsets, keys, is_null, self.doc_offsets = np.split(
            index, section_offsets[1:-1]
        )
        self._file = file
        self.keys = pa.array(keys, mask=is_null != 0)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, reading only the blocks that contain them."""
        first_block, offset_in_block = divmod(start, self._block_ids)
        start_byte, end_byte = (
            self._block_offsets[[first_block, -(-stop // self._block_ids)]]
            * _WORD_BYTES
        )
        words = np.frombuffer(
            self._file.read_at(end_byte - start_byte, start_byte), "<u8"
        )
        return simple8b.decode(words)[offset_in_block : offset_in_block + stop - start]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Encode all texts with the tokenizers library, append `end_id` to each, and write them sorted by `key`.

    The folder must be new and the key must be an integer. Null keys sort first. Rows with duplicate keys are all
    written, ordered by text hash. A null or empty text is encoded as just `end_id`.

    Input that is already sorted by key in its Parquet files is encoded without a shuffle. Other input is
    range-partitioned once. In both cases, each task encodes and writes its texts incrementally.
    """
    spark = docs.sparkSession
    folder = storage.resolve_new_folder(spark, folder)
    get_encoder = broadcast_tokenizer(spark, WordEncoder, tokenizer_file)

    def encode_batch(batch: pa.RecordBatch) -> DocumentBatch:
        ids, offsets = get_encoder().encode(batch["text"])
        # Copy the keys, because a zero-copy slice would keep the whole batch in memory.
        return (
            pa.concat_arrays([batch["key"]]),
            np.insert(ids, offsets[1:], end_id),
            np.diff(offsets) + 1,
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid4().hex[:8]
        for file_index, (first_key, file_batches) in enumerate(
            _group_batches_by_file(batches)
        ):
            file_name = f"tokens-{partition_id:06d}-{file_index:04d}-{attempt_id}.s8b"
            n_ids, n_docs = write_file(
                f"{folder}/{file_name}", map(encode_batch, file_batches)
            )
            yield [first_key], [partition_id], [file_index], [file_name], [n_ids], [
                n_docs
            ]

    texts = docs.select(
        F.col(key).cast("long").alias("key"), text_or_empty(text).alias("text")
    )
    schema = (
        "first_key long, task int, number int, file string, n_ids long, n_docs long"
    )
    files = map_batches(_with_range_id(texts), write_partition, schema)
    start = F.sum("n_ids").over(Window.orderBy("first_key", "task", "number")) - F.col(
        "n_ids"
    )
    files.select("file", start.alias("start"), "n_ids", "n_docs").write.parquet(
        f"{folder}/manifest"
    )


def _with_range_id(texts: DataFrame) -> DataFrame:
    """Add a `range` id so that a partition's rows with the same id form a sorted, contiguous part of the stream."""
    if is_sorted_by(texts, "key"):
        return texts.withColumn("range", file_split_id(texts))
    sort_keys = ["key", F.xxhash64("text")]
    partitioned = (
        texts.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .drop("origin")
    )
    return partitioned.sortWithinPartitions(*sort_keys).withColumn("range", F.lit(0))


def _group_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int | None, Iterator[pa.RecordBatch]]]:
    """Yield the first key and the batch slices of each output file. A file never spans multiple ranges."""
    for _, slices in groupby(
        _slice_batches_by_range(batches), lambda batch: batch["range"][0].as_py()
    ):
        for first_slice in slices:
            yield first_slice["key"][0].as_py(), chain(
                [first_slice], islice(slices, SLICES_PER_FILE - 1)
            )


def _slice_batches_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(ragged.run_start_mask(batch["range"].to_numpy()))
        for range_batch in (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        ):
            yield from (
                range_batch[row_slice]
                for row_slice in slices_by_size(range_batch["text"])
            )


def read_token_files(
    spark: SparkSession, folder: str, key: str = "doc_id", packed: bool = False
) -> DataFrame:
    """Read each document's `key`, global `start` offset and `token_ids`, including the end id.

    `token_ids` is an array, or a binary column of little-endian unsigned 32-bit integers if `packed` is set.
    """
    folder = FileSystem(spark, folder).qualified(folder)

    def build_token_column(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        if packed:
            return ragged.to_strings(ids.astype("<u4"), 4 * offsets, pa.large_binary())
        return ragged.to_lists(pa.array(ids, pa.int32()), offsets)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with storage.open_file(f"{folder}/{entry['file']}") as file:
                reader = TokenFile(file)
                for doc_slice in ragged.chunk_slices(reader.doc_offsets, IDS_PER_BATCH):
                    offsets = reader.doc_offsets[doc_slice.start : doc_slice.stop + 1]
                    ids = build_token_column(
                        reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    )
                    yield reader.keys[doc_slice], entry["start"] + offsets[:-1], ids

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    files = manifest.select("file", "start").repartition(
        get_shuffle_partitions(manifest)
    )
    return map_batches(
        files,
        read_files,
        f"`{key}` long, start long, token_ids {'binary' if packed else 'array<int>'}",
    )
