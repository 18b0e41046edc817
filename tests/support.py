"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType
from pyspark.status import SparkJobInfo

from lodgemart.operators.skew import HOT_ROWS_SETTING
from lodgemart.sources import schemas
from lodgemart.sources.scratch import new_scratch_path

PARSERS_BY_TYPE = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}

FEE_RATES = [("portal", "0.1500"), ("agent", "0.0800"), ("direct", "0.0000")]
CHANNELS = [("Portal", "Portal"), ("AGENT", "Agent"), ("direct", "Direct")]


def make_booking(
    booking_id: str | None = "b1",
    check_in="2026-03-01",
    check_out="2026-03-04",
    **others,
) -> dict:
    """Build a raw booking row with valid defaults and optional field overrides."""
    return {
        "booking_id": booking_id,
        "property_id": "p1",
        "guest_id": "g1",
        "channel": "portal",
        "status": "confirmed",
        "check_in": check_in,
        "check_out": check_out,
        "gross_amount": "300.00",
        "currency": "usd",
        "created_at": "2026-02-01",
        "updated_at": "2026-02-01",
        **others,
    }


def make_message(message_id: int, booking_id: str | None = "b1", **others) -> dict:
    """Build a channel message with valid defaults and optional field overrides."""
    return {
        "message_id": message_id,
        "received_at": "2026-07-01",
        **make_booking(booking_id, **others),
    }


def listing(
    property_id: str | None = "p1", captured_at="2026-01-10 08:00", **others
) -> dict:
    """Build a snapshot of a property listing as of `captured_at`."""
    return {
        "property_id": property_id,
        "name": "Pine Cabin",
        "status": "Active",
        "nightly_rate": "100.00",
        "city": "Eastwick",
        "bedrooms": 2,
        "created_at": "2025-01-01",
        "updated_at": "2025-01-01",
        "captured_at": captured_at,
        **others,
    }


def make_guest(guest_id: str | None = "g1", **others) -> dict:
    """Build a raw guest row. Names and email addresses in these tests are synthetic."""
    return {
        "guest_id": guest_id,
        "full_name": f"Guest {guest_id}",
        "email": f"{guest_id}@example.com",
        **others,
    }


def make_arrow_table(
    schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Dates, timestamps and decimals may be given as strings."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    columns = {}
    for field in schema:
        parse = PARSERS_BY_TYPE.get(type(field.dataType))
        values = (record.get(field.name) for record in records)
        columns[field.name] = [
            parse(value) if parse and isinstance(value, str) else value
            for value in values
        ]
    return pa.table(columns, schema=to_arrow_schema(schema))


def make_df(schema: StructType | str, rows: Iterable[Mapping | tuple]) -> DataFrame:
    """Create a DataFrame from the given rows using the active Spark session."""
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def write_sources(source_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write the source tables as Parquet. Omitted tables are empty, except for the default channels and fee rates."""
    source_dir.mkdir(parents=True, exist_ok=True)
    tables = {"raw_channels": CHANNELS, "channel_fee_rates": FEE_RATES, **tables}
    for name, schema in schemas.SCHEMAS_BY_TABLE.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting dates, timestamps and decimals to strings."""

    def normalize_value(value: object) -> object:
        return (
            str(value).removesuffix(" 00:00:00")
            if isinstance(value, date | Decimal)
            else value
        )

    return [
        tuple(map(normalize_value, row))
        for row in df.select(*(columns or ["*"])).collect()
    ]


def assert_rows(df: DataFrame, columns: str, expected: Iterable[tuple]) -> None:
    """Assert that the space-separated columns, as collected by `values`, match `expected`, ignoring row order."""
    assert Counter(values(df, *columns.split())) == Counter(expected)


def assert_same_rows(left_df: DataFrame, right_df: DataFrame) -> None:
    """Assert that two DataFrames contain the same rows on the columns of `right_df`, ignoring row order."""
    assert Counter(values(left_df, *right_df.columns)) == Counter(values(right_df))


def run_sql(sql: str, source_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a source directory."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, source_dir: str) -> None:
    """Assert that a DataFrame matches a DuckDB query, ignoring row order. Only floats are compared with a tolerance."""
    actual = df.toArrow()
    expected = run_sql(sql, source_dir)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields:
        actual_column = actual[field.name]
        expected_column = expected[field.name].cast(field.type)
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                rtol=1e-9,
                err_msg=field.name,
            )
        elif not actual_column.equals(expected_column):
            for row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
                assert (
                    row[field.name] == expected_row[field.name]
                ), f"{row} != {expected_row}"


def list_scratch_entries(spark: SparkSession) -> set[Path]:
    """Return the paths in the session's scratch directory."""
    return set(
        Path(new_scratch_path(spark, "unused").removeprefix("file:")).parent.glob("*")
    )


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield I/O metrics for the block's jobs, populated on exit: `shuffled` and `wrote` (bytes), and `shuffled_rows`."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage in map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in _iter_executed_stages(job)},
    ):
        metrics.update(
            shuffled=stage.shuffleWriteBytes(),
            shuffled_rows=stage.shuffleWriteRecords(),
        )
        metrics.update(wrote=stage.outputBytes())


def _iter_executed_stages(job: SparkJobInfo) -> Iterator[int]:
    """Return the job's stage IDs that are still tracked, since a long-running session soon evicts skipped stages."""
    return filter(
        SparkSession.active().sparkContext.statusTracker().getStageInfo, job.stageIds
    )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def planned_as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force large-table query plans: disable broadcasts and partition coalescing, and lower the hot key threshold."""
    large_table_conf = {
        HOT_ROWS_SETTING: "6",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_table_conf), patch(
        "lodgemart.operators.joins.TINY_TABLE_BYTES", -1
    ):
        yield
