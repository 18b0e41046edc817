"""Build a validated star schema from raw sources, as an initial, incremental or full-refresh run.

Each relation is validated before its dependents are built. A failed check skips only downstream relations.
Marts that pass validation are published together at the end, so an interrupted build leaves every mart
unchanged and is always safe to retry.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import timedelta
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lodgemart.functions.dates import ALL_DATES, DateRange
from lodgemart.models import catalog
from lodgemart.models.bookings import (
    clipped_stays,
    enrich_bookings,
    build_skew_balanced_spans,
    find_occupied_nights,
)
from lodgemart.models.dimensions import (
    CALENDAR,
    channel_dimension,
    date_dimension,
    guest_dimension,
    property_dimension,
)
from lodgemart.models.facts import (
    Dimensions,
    build_booking_fact,
    build_occupancy_from_spans,
)
from lodgemart.models.staging import (
    stage_bookings,
    stage_channels,
    stage_guests,
    stage_properties,
)
from lodgemart.operators.incremental import LOOKBACK, lookback
from lodgemart.operators.joins import materialize_for_broadcast
from lodgemart.plans.repair import (
    QuarantineSplit,
    sift_bookings,
    sift_by_key,
    sift_channels,
)
from lodgemart.plans.results import BuildFailed, BuildResult, Outcome
from lodgemart.plans.snapshots import PROPERTY_SNAPSHOT
from lodgemart.quality.checks import CheckRunner
from lodgemart.quality.suite import BOOKING_FACT_KEY, SUITE
from lodgemart.session import JobPool
from lodgemart.sources.landing import read_stored_fee_rates
from lodgemart.sources.quarantine import quarantine
from lodgemart.sources.scratch import scratch_scope
from lodgemart.sources.tables import Sources, get_latest_capture
from lodgemart.sources.warehouse import TableVersion, Table, Warehouse

DIMENSIONS = ("dim_property", "dim_channel", "dim_guest", "dim_date")
# Intermediate fact load steps that don't depend on the dimensions. They aren't relations, so they aren't reported.
_CHANGES, _SPANS = "booking_changes", "stay_spans"


class DataQualityPolicy(StrEnum):
    """How a build handles invalid source data.

    STRICT loads the sources unchanged and runs every check, so invalid data fails the build.
    REPAIR quarantines the rows that would fail a check, then runs every check.
    KEYED allows invalid data, but enforces one fact row per booking: it quarantines incoming bookings
    with a null or conflicting id, and checks only that key.
    AS_IS rejects no bookings and runs no checks. Its fact load is a plain delete+insert, which keeps duplicates.
    """

    STRICT = "strict"
    REPAIR = "repair"
    KEYED = "keyed"
    AS_IS = "as-is"


CHECKS_BY_POLICY = {
    DataQualityPolicy.STRICT: SUITE,
    DataQualityPolicy.REPAIR: SUITE,
    DataQualityPolicy.KEYED: BOOKING_FACT_KEY,
    DataQualityPolicy.AS_IS: (),
}


@dataclass(frozen=True)
class BuildOptions:
    """Configuration for a warehouse build.

    If the booking fact exists, only bookings updated within `lookback` of its high-water mark or later are
    loaded, unless `full_refresh` is set. `only` limits the build to the named relations and their upstream
    dependencies. Occupancy covers the whole `calendar` by default; set `occupancy_window` to prevent
    mistyped years from inflating the daily fact.
    """

    policy: DataQualityPolicy = DataQualityPolicy.STRICT
    full_refresh: bool = False
    lookback: timedelta = LOOKBACK
    occupancy_window: DateRange = ALL_DATES
    calendar: DateRange = CALENDAR
    only: Collection[str] = ()

    @property
    def occupancy_days(self) -> DateRange:
        return self.occupancy_window & self.calendar


def build(
    spark: SparkSession,
    source_folder: str,
    warehouse_root: str,
    options: BuildOptions = BuildOptions(),
) -> BuildResult:
    """Build or update the warehouse at `warehouse_root` from the tables in `source_folder`.

    Fee rates already loaded into the warehouse take precedence over the source fee rates.
    """
    warehouse = Warehouse(spark, warehouse_root)
    return build_from(
        Sources.today(spark, source_folder, read_stored_fee_rates(warehouse)),
        warehouse,
        options,
    )


def build_from(
    sources: Sources, warehouse: Warehouse, options: BuildOptions = BuildOptions()
) -> BuildResult:
    """Build or update a warehouse, and raise `BuildFailed` if any check fails."""
    with scratch_scope(warehouse.spark), JobPool(warehouse.spark) as pool:
        result = _Build(sources, warehouse, options, pool).run()
    if result.failed_checks:
        raise BuildFailed(result)
    return result


@dataclass(frozen=True)
class _Step:
    """A node in the build DAG: a relation and the function that builds it from its parents' DataFrames.

    `after` lists ordering-only dependencies. The step waits for those included in the run, but ignores
    their check results.
    """

    name: str
    make: Callable[..., DataFrame]
    parents: Sequence[str] = ()
    after: Sequence[str] = ()


class _Build:
    """The state of a single build run. Independent relations are built concurrently."""

    def __init__(
        self,
        sources: Sources,
        warehouse: Warehouse,
        options: BuildOptions,
        pool: JobPool,
    ) -> None:
        self.sources = sources
        self.warehouse = warehouse
        self.options = options
        self.pool = pool
        self.is_incremental = (
            catalog.FCT_BOOKINGS.base in warehouse and not options.full_refresh
        )
        self.relations: dict[str, DataFrame] = {}
        self.auditor = CheckRunner(self.relations)
        self.marts: dict[str, list[TableVersion]] = {}
        self.repairs: list[TableVersion] = []
        self.quarantines: list[Future[TableVersion]] = []
        self.clipped: Future[int] | None = None

    def run(self) -> BuildResult:
        futures: dict[str, Future[Outcome]] = {}
        for step in _with_ancestors(self._steps(), self.options.only):
            parents = [futures[name] for name in step.parents]
            wait_for = [futures[name] for name in step.after if name in futures]
            futures[step.name] = self.pool.submit(
                self._make_and_check, step, parents, wait_for
            )
        outcomes = {
            name: future.result()
            for name, future in futures.items()
            if name not in (_CHANGES, _SPANS)
        }
        valid_drafts = [
            draft
            for name, drafts in self.marts.items()
            if outcomes[name].status == "passed"
            for draft in drafts
        ]
        self.warehouse.publish(
            *valid_drafts,
            *self.repairs,
            *(future.result() for future in self.quarantines),
        )
        return BuildResult(
            self.warehouse.spark, outcomes, self.clipped and self.clipped.result()
        )

    def _steps(self) -> list[_Step]:
        """Return all build steps in topological order."""
        sources, options = self.sources, self.options
        source = self._source
        view = self._view
        mart = self._mart
        find_nights_in_window = partial(
            find_occupied_nights, window=options.occupancy_days
        )
        # Run the quick merge first, so that a crash there doesn't waste a write of the daily fact, the largest table.
        merge_steps = ["fct_bookings"] if self.is_incremental else []
        return [
            source(
                "raw_bookings",
                sources.bookings,
                partial(sift_bookings, fee_rates=sources.fee_rates),
            ),
            source("raw_guests", sources.guests, partial(sift_by_key, key="guest_id")),
            source("raw_channels", sources.channels, sift_channels),
            source(
                "property_captures",
                get_latest_capture(sources.captures),
                partial(sift_by_key, key="property_id"),
            ),
            _Step("channel_fee_rates", lambda: sources.fee_rates),
            view("stg_bookings", stage_bookings, "raw_bookings"),
            view("stg_guests", stage_guests, "raw_guests"),
            view("stg_channels", stage_channels, "raw_channels"),
            view("stg_properties", stage_properties, "property_captures"),
            view(
                "bookings_enriched",
                enrich_bookings,
                "stg_bookings",
                "channel_fee_rates",
            ),
            view("occupied_nights", find_nights_in_window, "bookings_enriched"),
            _Step("property_snapshot", self._snapshot_listings, ["stg_properties"]),
            mart(catalog.DIM_PROPERTY, property_dimension, "property_snapshot"),
            mart(
                catalog.DIM_CHANNEL,
                channel_dimension,
                "stg_channels",
                "channel_fee_rates",
            ),
            mart(catalog.DIM_GUEST, guest_dimension, "stg_guests"),
            mart(
                catalog.DIM_DATE,
                partial(date_dimension, self.warehouse.spark, options.calendar),
            ),
            _Step(_CHANGES, self._select_bookings, ["bookings_enriched"]),
            _Step("fct_bookings", self._load_bookings, [_CHANGES, *DIMENSIONS]),
            _Step(_SPANS, self._find_spans, ["occupied_nights"], after=merge_steps),
            mart(
                catalog.FCT_OCCUPANCY_DAILY,
                _build_daily_occupancy,
                _SPANS,
                "dim_property",
                "dim_date",
            ),
        ]

    def _make_and_check(
        self,
        step: _Step,
        parents: Sequence[Future[Outcome]],
        wait_for: Sequence[Future],
    ) -> Outcome:
        for future in wait_for:
            future.result()
        if any(parent.result().status != "passed" for parent in parents):
            return Outcome()
        df = self.relations[step.name] = step.make(
            *(parent.result().rows for parent in parents)
        )
        checks = [
            check
            for check in CHECKS_BY_POLICY[self.options.policy]
            if check.relation == step.name
        ]
        return Outcome(
            df, [result for result in self.auditor.run(checks) if not result.passed]
        )

    def _source(
        self,
        name: str,
        raw: DataFrame,
        split_fn: Callable[[DataFrame], QuarantineSplit],
    ) -> _Step:
        return _Step(
            name,
            lambda: (
                self._repair(name, split_fn(raw))
                if self.options.policy is DataQualityPolicy.REPAIR
                else raw
            ),
        )

    def _repair(self, name: str, split: QuarantineSplit) -> DataFrame:
        """Write the repaired source to the warehouse, because views still read it after the build ends."""
        draft = self.warehouse.write(Table("repaired", name), self._accept(name, split))
        self.repairs.append(draft)
        return self.warehouse.read(draft)

    def _view(self, name: str, model: Callable[..., DataFrame], *parents: str) -> _Step:
        return _Step(
            name,
            lambda *inputs: catalog.register_temp_view(model(*inputs), name),
            parents,
        )

    def _mart(
        self, table: Table, model: Callable[..., DataFrame], *parents: str
    ) -> _Step:
        return _Step(
            table.name,
            lambda *inputs: self._hold(self.warehouse.write(table, model(*inputs))),
            parents,
        )

    def _accept(self, name: str, split: QuarantineSplit) -> DataFrame:
        self.quarantines.append(
            self.pool.submit(quarantine, self.warehouse, name, split.rejected)
        )
        return split.accepted

    def _hold(self, draft: TableVersion) -> DataFrame:
        self.marts[draft.table.name] = [draft]
        return self.warehouse.read(draft)

    def _snapshot_listings(self, _validated_properties: DataFrame) -> DataFrame:
        """Update the listing history and publish it immediately.

        Uses the raw captures so that an id with conflicting rows isn't treated as a deleted listing.
        """
        return PROPERTY_SNAPSHOT.catch_up(self.warehouse, self.sources.captures)

    def _select_bookings(self, _validated_bookings: DataFrame) -> DataFrame:
        """Select the bookings to load into the fact.

        Uses the raw rows so that the lookback filter is pushed down to the scan and exact duplicates can be
        distinguished from key conflicts.
        """
        raw = self.relations["raw_bookings"]
        if self.is_incremental:
            existing_fact = catalog.FCT_BOOKINGS.read(self.warehouse)
            raw = materialize_for_broadcast(
                lookback(raw, existing_fact, "updated_at", self.options.lookback)
            )
        if self.options.policy is DataQualityPolicy.KEYED:
            return self._accept("fct_bookings", sift_by_key(raw, "booking_id"))
        return raw

    def _load_bookings(self, raw: DataFrame, *dimensions: DataFrame) -> DataFrame:
        staged = stage_bookings(raw)
        fact_table = catalog.FCT_BOOKINGS
        fact_rows = build_booking_fact(
            enrich_bookings(staged, self.sources.fee_rates),
            Dimensions(*dimensions),
            staged,
        )
        load_fn = fact_table.merge if self.is_incremental else fact_table.write
        drafts = self.marts["fct_bookings"] = load_fn(self.warehouse, fact_rows)
        return fact_table.read(self.warehouse, *drafts)

    def _find_spans(self, _validated_nights: DataFrame) -> DataFrame:
        """Build spans from the stays, whose date bounds give the operating days without exploding nights twice."""
        bookings = self.relations["stg_bookings"]
        date_range = self.options.occupancy_days
        self.clipped = self.pool.submit(clipped_stays(bookings, date_range).count)
        return build_skew_balanced_spans(bookings, date_range)


def _build_daily_occupancy(
    spans: DataFrame, dim_property: DataFrame, _validated_dates: DataFrame
) -> DataFrame:
    return build_occupancy_from_spans(spans, dim_property)


def _with_ancestors(steps: Sequence[_Step], names: Collection[str]) -> list[_Step]:
    """Return the named steps and their upstream dependencies, or all steps if `names` is empty."""
    known = {step.name for step in steps}
    selected = set(names or known)
    if unknown := selected - known:
        raise ValueError(f"no such relations: {', '.join(sorted(unknown))}")
    for step in reversed(steps):
        if step.name in selected:
            selected.update(step.parents)
    return [step for step in steps if step.name in selected]
