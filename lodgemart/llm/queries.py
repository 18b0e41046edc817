"""Queries that run each operator on a full source table, returning digests in place of large results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm import byte_bpe
from lodgemart.llm.decontamination import find_contamination
from lodgemart.llm.language_id import fit_language_model, identify_languages
from lodgemart.llm.layout import repartition_small_scan
from lodgemart.llm.line_dedup import apply_bitmaps, compute_keep_bitmaps
from lodgemart.llm.pretokens import vocabulary_path
from lodgemart.llm.simhash import find_near_duplicate_groups
from lodgemart.llm.tasks import text_or_empty
from lodgemart.llm.token_counts import count_tokens
from lodgemart.llm.token_files import read_token_files, write_token_files
from lodgemart.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from lodgemart.llm.voronoi_join import top_k_inner_products
from lodgemart.llm.warc_reader import build_payload_index, read_warc
from lodgemart.llm.warc_writer import write_warc
from lodgemart.sources.scratch import new_scratch_path
from lodgemart.sources.tables import source_path

SITE_RULES = (
    Rule.site(ALLOW, "org", "/"),
    Rule.site(BLOCK, "example.org", "/es/"),
    Rule.site(BLOCK, "example.org", "/en/1"),
    Rule.site(ALLOW, "com", "/fr/"),
    Rule.site(BLOCK, "com", "/de/"),
)
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
STREAM_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
QUANTISATION_STEPS = 256
QUERY_SAMPLE_INTERVAL = 50
NUM_NEIGHBOURS = 5
# WARC records require a date, but the pages have no fetch timestamp.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1)


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `benchmark`, `pages` or `embeddings` table, including any extra columns."""
    return spark.read.parquet(source_path(source_dir, table_name))


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read `documents`, repartitioning small scans for CPU-intensive text operators."""
    return repartition_small_scan(read_table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching site rule and verdict (`allow` if no rule matches)."""
    pages_df = read_table(spark, source_dir, "pages")
    return judge_urls(pages_df, SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language. One third, chosen by ID hash, is `held_out` of training for evaluation."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs_df = read_table(spark, source_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_language_model(docs_df.filter(~F.col("held_out")))
    return identify_languages(repartition_small_scan(docs_df), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_documents(spark, source_dir))
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's overlapping word count, a digest of matched benchmark items and a contamination flag."""
    overlap_df = find_contamination(
        read_documents(spark, source_dir), read_table(spark, source_dir, "benchmark")
    )
    item_cols = [
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest("item_ids").alias("items_sha256"),
    ]
    return overlap_df.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's line count, dropped boilerplate line count and a digest of the remaining text."""
    docs_df = read_table(spark, source_dir, "documents")
    text_digest = F.sha2(text_or_empty("text"), 256).alias("kept_sha256")
    return apply_bitmaps(docs_df, compute_keep_bitmaps(docs_df)).select(
        "doc_id", "n_lines", "n_dropped", text_digest
    )


def with_round_trip(df: DataFrame) -> DataFrame:
    """Add `token_ids`, the token count, and digests of the token IDs and the decoded bytes."""
    digests = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": _list_digest("token_ids"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return (
        byte_bpe.encode_and_decode(df, vocabulary_path(ENCODING_VOCABULARY))
        .withColumns(digests)
        .drop("decoded")
    )


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual byte-level vocabulary and return the digests."""
    encoded_df = with_round_trip(read_documents(spark, source_dir))
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 1,024-token context window."""
    counts_df = count_tokens(
        read_documents(spark, source_dir), vocabulary_path(COUNTING_VOCABULARY)
    )
    n_bytes = F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th vector by inner product, after quantising to integers."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * QUANTISATION_STEPS
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    df = read_table(spark, source_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantise)
    )
    neighbours_df = top_k_inner_products(
        df.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), df, NUM_NEIGHBOURS
    )
    return neighbours_df.withColumnRenamed("neighbour_id", "vec_id")


def token_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the documents as token files and read back each document's start offset, token count and checksum."""
    token_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, source_dir),
        token_dir,
        vocabulary_path(STREAM_VOCABULARY),
        END_OF_DOCUMENT,
    )
    df = read_token_files(spark, token_dir, packed=True)
    return df.selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the pages as WARC archives and read back an index of the payload each record stores or references."""
    archive_dir = new_scratch_path(spark, "archives")
    write_warc(
        read_table(spark, source_dir, "pages"), archive_dir, UNKNOWN_CAPTURE_TIME
    )
    return build_payload_index(read_warc(spark, archive_dir))


def _list_digest(col_name: str) -> Column:
    return F.sha2(F.array_join(F.col(col_name).cast("array<string>"), ","), 256)
