"""Helpers for running vectorised Python in Spark tasks on size-bounded slices of Arrow batches."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodgemart.functions.columns import unique_column_name
from lodgemart.llm import ragged
from lodgemart.sources.filesystem import FileSystem
from lodgemart.sources.scratch import new_scratch_path

DEFAULT_SLICE_SIZE = 2 * 1024**2

Columns = Sequence[np.ndarray | pa.Array | list]

_contexts_with_package: WeakSet = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application, unless it runs from an archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_path = f"{new_scratch_path(spark, 'code')}.zip"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    filesystem = FileSystem(spark, zip_path)
    filesystem.create(zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualified(zip_path))
    _contexts_with_package.add(spark.sparkContext)


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def slices_by_size(
    values: pa.Array, slice_size: int = DEFAULT_SLICE_SIZE
) -> Iterator[slice]:
    """Yield consecutive slices of about `slice_size` bytes for strings, or `slice_size` elements for lists."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return ragged.chunk_slices(
        ragged.lengths_to_offsets(lengths.fill_null(0).to_numpy()), slice_size
    )


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], Columns],
    schema_ddl: str,
    slice_size: int = DEFAULT_SLICE_SIZE,
) -> DataFrame:
    """Add the `schema_ddl` columns by applying `compute_fn` to slices of `input_col`. No other column leaves the JVM."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices_by_size(batch, slice_size):
                yield pa.record_batch(
                    list(compute_fn(batch[row_slice])), schema=arrow_schema
                ).to_struct_array()

    result_col = unique_column_name(df, "computed")
    udf_result = F.arrow_udf(compute_slices, schema)(input_col)
    # Wrap the UDF in explode so it runs once. With a plain projection, filter pushdown would evaluate it twice.
    result_df = df.withColumn(result_col, F.explode(F.array(udf_result)))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame,
    transform_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields the `schema_ddl` columns as plain arrays."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform_fn(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(transform_batches, schema_ddl)
