"""Fault injection on real data and storage, to verify that a build that fails mid-merge can be retried."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.money import sum_money
from lodgemart.models.catalog import FCT_BOOKINGS
from lodgemart.plans.build import BuildOptions, build_from
from lodgemart.plans.snapshots import PROPERTY_SNAPSHOT
from lodgemart.sources.tables import Sources
from lodgemart.sources.warehouse import TableVersion, Table, Warehouse


class BuildInterrupted(RuntimeError):
    """Raised to simulate a crash during a build."""


class FailingWarehouse(Warehouse):
    """A warehouse that fails after writing merged fact rows, before they are validated or published."""

    def append(
        self, table: Table, df: DataFrame, dropping: Collection[str] = ()
    ) -> TableVersion:
        draft = super().append(table, df, dropping)
        if table == FCT_BOOKINGS.changes:
            raise BuildInterrupted(f"stopped while merging into {table.path}")
        return draft


def simulate_build_restart(
    spark: SparkSession,
    root: str,
    initial_sources: Sources,
    updated_sources: Sources,
    options: BuildOptions,
) -> DataFrame:
    """Build from `initial_sources`, then interrupt and retry a build from `updated_sources`.

    Returns one row per stage, summarizing the booking fact visible to readers at that point. Every run
    and read uses a new warehouse instance, so each sees only persisted state.
    """
    build_from(initial_sources, Warehouse(spark, root), options)
    initial_state = _summarize_published_state("first", Warehouse(spark, root))
    with suppress(BuildInterrupted):
        build_from(updated_sources, FailingWarehouse(spark, root), options)
    # The history is published before the marts, so its row count isn't meaningful for an interrupted build.
    interrupted_state = _summarize_published_state(
        "stopped", Warehouse(spark, root)
    ).withColumn("versions", F.lit(None))
    build_from(updated_sources, Warehouse(spark, root), options)
    return initial_state.union(interrupted_state).union(
        _summarize_published_state("restarted", Warehouse(spark, root))
    )


def _summarize_published_state(stage: str, warehouse: Warehouse) -> DataFrame:
    summary = FCT_BOOKINGS.read(warehouse).select(
        F.lit(stage).alias("stage"),
        F.count("*").alias("fact_rows"),
        sum_money("net_revenue").alias("net_revenue"),
        F.max("updated_at").alias("high_water_mark"),
        F.count_distinct("property_key").alias("property_keys"),
    )
    return summary.withColumn(
        "versions", warehouse.read(PROPERTY_SNAPSHOT.table).agg(F.count("*")).scalar()
    )
