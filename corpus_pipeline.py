"""Five-stage pipeline from raw documents to token ids. Each stage processes the full output of the previous one.

A stage takes the session, a documents DataFrame and the source directory. All stages except the last preserve
their input columns, including any extra ones. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm.decontamination import find_contamination
from lodgemart.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_languages,
)
from lodgemart.llm.layout import repartition_small_scan
from lodgemart.llm.line_dedup import apply_bitmaps, compute_keep_bitmaps
from lodgemart.llm.queries import read_table, with_round_trip
from lodgemart.llm.simhash import drop_near_duplicates
from lodgemart.sources.scratch import materialize, temporarily_stored

# Minimum fraction of words in the dominant language. Below it, a text is mixed-language rather than just quoting.
MIN_LANGUAGE_SCORE = 0.5


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack non-text columns into `others`, so added columns can't overwrite them."""
    extra_columns = (
        F.col(_quote_identifier(name)) for name in docs.columns if name != "text"
    )
    return docs.select("doc_id", "text", F.struct(*extra_columns).alias("others"))


def _unpack_extra_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    return packed_df.select("text", "others.*").select(
        *map(_quote_identifier, original_df.columns)
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on labelled documents, and drop documents with no letters or no dominant language.

    Null texts are also dropped. A missing label does not exclude a document, unless all documents are unlabelled.
    """
    identified = identify_languages(
        _pack_extra_columns(repartition_small_scan(docs)), fit_language_model(docs)
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _unpack_extra_columns(identified.filter(is_known), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines and update `n_chars`. All rows are kept, even if their text becomes empty."""
    deduplicated = apply_bitmaps(_pack_extra_columns(docs), compute_keep_bitmaps(docs))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(
            F.col("others.n_chars")
        )
        deduplicated = deduplicated.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _unpack_extra_columns(deduplicated, docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per SimHash cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose word overlap with the `benchmark` table reaches 5%. Other documents are unchanged."""
    flagged = find_contamination(
        _pack_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_extra_columns(flagged.filter(~F.col("contaminated")), docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its byte-level BPE `token_ids`, token count and round-trip digests."""
    return with_round_trip(docs).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Each output is written to shared storage; only the last is retained."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, encode = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in cleaning_stages:
            docs = stack.enter_context(
                temporarily_stored(stage(spark, docs, sf_dir), spark)
            )
        return materialize(encode(spark, docs, sf_dir))
