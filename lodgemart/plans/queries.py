"""Query entry points for builds and repairs. Those that write use a new warehouse in the shared scratch folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lodgemart.models.bookings import OCCUPANCY_WINDOW
from lodgemart.models.catalog import FCT_BOOKINGS
from lodgemart.models.listings import cast_validity_to_string
from lodgemart.models.staging import stage_bookings
from lodgemart.operators.history import CAPTURED_AT
from lodgemart.operators.incremental import get_high_water_mark, lookback
from lodgemart.plans.build import (
    DIMENSIONS,
    BuildOptions,
    DataQualityPolicy,
    build,
    build_from,
)
from lodgemart.plans.maintenance import (
    refresh_booking_fact,
    refresh_nights,
    rekey_booking_fact,
    store_nights,
)
from lodgemart.plans.recovery import simulate_build_restart
from lodgemart.plans.repair import reconcile_bookings
from lodgemart.plans.snapshots import BOOKING_SNAPSHOT, PROPERTY_SNAPSHOT
from lodgemart.sources.scratch import new_scratch_path
from lodgemart.sources.tables import (
    Sources,
    get_earlier_captures,
    get_latest_capture,
    read_source,
)
from lodgemart.sources.warehouse import Warehouse

# Capture timestamps of the prior and current booking extracts.
PRIOR_CAPTURED_AT = datetime(2026, 6, 1)
TODAY_CAPTURED_AT = datetime(2026, 7, 1, 6)

_FACTS = ("fct_bookings", "fct_occupancy_daily")
_MODELS = (
    "property_snapshot",
    "bookings_enriched",
    "occupied_nights",
    *DIMENSIONS,
    *_FACTS,
)
FULL_REPAIR = BuildOptions(
    DataQualityPolicy.REPAIR, full_refresh=True, occupancy_window=OCCUPANCY_WINDOW
)
_STRICT = BuildOptions(occupancy_window=OCCUPANCY_WINDOW)
_KEYED = BuildOptions(DataQualityPolicy.KEYED, occupancy_window=OCCUPANCY_WINDOW)
_KEYED_FACT = BuildOptions(DataQualityPolicy.KEYED, only=("fct_bookings",))


def _run_initial_and_incremental_builds(
    spark: SparkSession, folder: str, options: BuildOptions
) -> Warehouse:
    warehouse = Warehouse.in_scratch(spark)
    build_from(Sources.previous(spark, folder), warehouse, options)
    build_from(Sources.today(spark, folder), warehouse, options)
    return warehouse


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full, validated build that quarantines invalid rows, and return its control totals."""
    return build(
        spark, folder, new_scratch_path(spark, "warehouse"), FULL_REPAIR
    ).control_totals(_MODELS)


def booking_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return source booking counts and gross amounts by disposition under the REPAIR policy."""
    sources = Sources.today(spark, folder)
    return reconcile_bookings(sources.bookings, sources.fee_rates)


def incremental_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the next incremental load: today's staged bookings within the prior load's lookback window."""
    current_bookings = read_source(spark, folder, "raw_bookings")
    prior_bookings = read_source(spark, folder, "prior_bookings")
    return stage_bookings(lookback(current_bookings, prior_bookings, "updated_at"))


def incremental_build(spark: SparkSession, folder: str) -> DataFrame:
    """Return the booking fact after an initial build on the prior sources and an incremental build on today's."""
    return FCT_BOOKINGS.read(_run_initial_and_incremental_builds(spark, folder, _KEYED))


def incremental_build_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the published state before an incremental build, after interrupting it, and after retrying it."""
    initial_sources = Sources.previous(spark, folder)
    updated_sources = Sources.today(spark, folder)
    return simulate_build_restart(
        spark,
        new_scratch_path(spark, "warehouse"),
        initial_sources,
        updated_sources,
        _KEYED,
    )


def incremental_delete_insert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the booking fact after an initial load and an incremental delete+insert, with no rows rejected."""
    return FCT_BOOKINGS.read(
        _run_initial_and_incremental_builds(
            spark, folder, BuildOptions(DataQualityPolicy.AS_IS, only=("fct_bookings",))
        )
    )


def full_refresh_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bookings that a full refresh corrects in the incrementally loaded fact."""
    warehouse = _run_initial_and_incremental_builds(spark, folder, _KEYED_FACT)
    return refresh_booking_fact(Sources.today(spark, folder), warehouse, _KEYED_FACT)


def rekey_stored_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Re-key the previous build's fact against today's listings and guests, and return the changed keys."""
    warehouse = Warehouse.in_scratch(spark)
    prior_sources = Sources.previous(spark, folder)
    build_from(prior_sources, warehouse, _KEYED_FACT)
    build_from(
        Sources.today(spark, folder),
        warehouse,
        BuildOptions(DataQualityPolicy.KEYED, only=("dim_property", "dim_guest")),
    )
    return rekey_booking_fact(warehouse, prior_sources.bookings)


def occupancy_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the occupied nights that change when refreshing from the prior bookings to today's."""
    warehouse = Warehouse.in_scratch(spark)
    store_nights(
        warehouse,
        stage_bookings(read_source(spark, folder, "prior_bookings")),
        OCCUPANCY_WINDOW,
    )
    return refresh_nights(
        warehouse,
        stage_bookings(read_source(spark, folder, "raw_bookings")),
        OCCUPANCY_WINDOW,
    )


def property_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listing history after backfilling the earlier captures and then applying the latest."""
    warehouse = Warehouse.in_scratch(spark)
    captures = read_source(spark, folder, "property_captures")
    history = PROPERTY_SNAPSHOT.catch_up(warehouse, get_earlier_captures(captures))
    if latest_captured_at := get_high_water_mark(captures, CAPTURED_AT):
        history = PROPERTY_SNAPSHOT.take(
            warehouse, get_latest_capture(captures), latest_captured_at
        )
    return cast_validity_to_string(history)


def booking_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of each booking's terms across the prior and current extracts."""
    warehouse = Warehouse.in_scratch(spark)
    BOOKING_SNAPSHOT.take(
        warehouse, read_source(spark, folder, "prior_bookings"), PRIOR_CAPTURED_AT
    )
    return BOOKING_SNAPSHOT.take(
        warehouse, read_source(spark, folder, "raw_bookings"), TODAY_CAPTURED_AT
    )
