"""Bulk loads into typed raw tables: generic sources, CSV booking exports, and the fee rate seed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lodgemart.functions.csv_text import has_valid_quoting, parse_field, split_fields
from lodgemart.session import run_concurrently
from lodgemart.sources import schemas
from lodgemart.sources.quarantine import quarantine
from lodgemart.sources.tables import cast_to_schema
from lodgemart.sources.warehouse import Table, Warehouse

LANDED_BOOKINGS = Table("raw", "exported_bookings")
FEE_SEED = Table("seeds", "channel_fee_rates")
REJECTED_LINES = "booking_export_lines"
REJECTED_FILE_LINES = "booking_export_files"

# Standard CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def land_raw(
    warehouse: Warehouse, name: str, df: DataFrame, schema: StructType
) -> DataFrame:
    """Overwrite a raw table with `df` cast to `schema`, and return the stored table."""
    return warehouse.replace(Table("raw", name), cast_to_schema(df, schema))


def parse_lines(lines: DataFrame, schema: StructType = schemas.BOOKINGS) -> DataFrame:
    """Parse non-header export lines into the typed columns of `schema`, with a `reason` for malformed lines.

    In order of precedence, the reason is 'quoting', 'field_count', or the first column that fails to parse.
    Lines are parsed independently, so one large file parallelizes as well as many small ones.
    """
    return _parse_records(lines.filter("line_no > 1"), schema)


def _parse_records(
    lines: DataFrame, schema: StructType = schemas.BOOKINGS
) -> DataFrame:
    text = F.col("line_text")
    fields = F.col("_fields")
    # Wrapping the split in a generator stops Catalyst from re-evaluating it in every downstream filter.
    split_expr = F.explode(F.array(F.when(has_valid_quoting(text), split_fields(text))))
    raw_values = {
        field.name: F.get(fields, position) for position, field in enumerate(schema)
    }
    parsed_values = {
        field.name: parse_field(raw_values[field.name], field.dataType)
        for field in schema
    }
    reason = F.when(fields.isNull(), "quoting").when(
        F.size(fields) != len(schema), "field_count"
    )
    for field in schema:
        if not isinstance(field.dataType, StringType):
            reason = reason.when(
                (raw_values[field.name] != "") & F.col(field.name).isNull(), field.name
            )
    return (
        lines.withColumn("_fields", split_expr)
        .withColumns(parsed_values)
        .withColumn("reason", reason)
        .drop("_fields")
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the numbered export lines that fail to parse, each with its `reason`. Headers are skipped."""
    return _get_malformed_lines(lines.filter("line_no > 1"))


def _get_malformed_lines(lines: DataFrame) -> DataFrame:
    return (
        _parse_records(lines)
        .filter("reason IS NOT NULL")
        .select(*lines.columns, "reason")
    )


def land_bookings(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the raw booking table with the valid numbered lines, quarantine the rest, and return the table."""
    return _land(warehouse, lines.filter("line_no > 1"), ["line_id"], REJECTED_LINES)


def land_booking_files(warehouse: Warehouse, csv_folder: str) -> DataFrame:
    """Like `land_bookings`, but read CSV files recursively from a folder. Each line is one record.

    Headers are detected by their column names, so files can be read in splits and concatenated files also load.
    """
    text_df = warehouse.spark.read.text(str(csv_folder), recursiveFileLookup=True)
    lines = text_df.selectExpr("_metadata.file_path AS file_name", "value AS line_text")
    is_header = F.col("line_text").rlike(
        "(?i)^" + ",".join(f'"?{name}"?' for name in schemas.BOOKINGS.names) + "$"
    )
    return _land(warehouse, lines.filter(~is_header), [], REJECTED_FILE_LINES)


def _land(
    warehouse: Warehouse,
    lines: DataFrame,
    lineage_cols: list[str],
    quarantine_name: str,
) -> DataFrame:
    valid_df = (
        _parse_records(lines)
        .filter("reason IS NULL")
        .select(*lineage_cols, *schemas.BOOKINGS.names)
    )
    writes = [
        partial(warehouse.write, LANDED_BOOKINGS, valid_df),
        partial(quarantine, warehouse, quarantine_name, _get_malformed_lines(lines)),
    ]
    warehouse.publish(*run_concurrently(warehouse.spark, writes))
    return warehouse.read(LANDED_BOOKINGS)


def read_landed_bookings(warehouse: Warehouse) -> DataFrame:
    """Read the most recently landed bookings for use as a build source."""
    return warehouse.read(LANDED_BOOKINGS).select(*schemas.BOOKINGS.names)


def read_seed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a seed CSV file with an explicit schema. A mismatched header or malformed line fails the read."""
    # Use a null marker that never occurs in the data, so quoted empty fields stay empty strings instead of null.
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "multiLine": True,
        "nullValue": "\0",
    }
    return spark.read.csv(
        str(path),
        schema=schema,
        unescapedQuoteHandling="RAISE_ERROR",
        **strict_options,
        **CSV_DIALECT,
    )


def load_fee_rates(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the fee rate table from a CSV file and return it. An invalid file leaves the table unchanged."""
    version = warehouse.write(
        FEE_SEED, read_seed(warehouse.spark, path, schemas.FEE_RATES)
    )
    # A duplicate channel code would fan out the join, duplicating every booking for that channel.
    if (
        duplicate := warehouse.read(version)
        .groupBy("channel_code")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"{path} lists the channel {duplicate.channel_code!r} more than once"
        )
    warehouse.publish(version)
    return warehouse.read(FEE_SEED)


def read_stored_fee_rates(warehouse: Warehouse) -> DataFrame | None:
    """Read the stored fee rates, or return None if they have not been loaded."""
    return warehouse.read(FEE_SEED) if FEE_SEED in warehouse else None
