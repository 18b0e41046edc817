"""Data quality check types and a runner that executes them concurrently."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import ChainMap, defaultdict
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial, reduce
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lodgemart.operators.dedupe import find_duplicate_keys
from lodgemart.operators.joins import lookup_join
from lodgemart.session import JobPool, run_concurrently
from lodgemart.sources.scratch import temporarily_stored

Relations = Mapping[str, DataFrame]

_CheckResult = Row("relation", "column_name", "check_name", "failures", "passed")


@dataclass(frozen=True)
class Check(ABC):
    """A check on one column of a relation. Subclasses define `name`. Nulls pass every check except `not_null`."""

    relation: str
    column: str

    @abstractmethod
    def violations(self, relations: Relations) -> DataFrame:
        """Return the violations, empty if the check passes. `CheckRunner` reports their exact count."""

    def suspect(self) -> Column:
        """Return an expression that is non-null for potential violations and null for rows known to pass."""
        return F.col(self.column)


class ValueCountCheck(Check):
    """A check evaluated once per distinct value of `suspect()`."""

    @abstractmethod
    def failures(self, row_count: Column, in_parent: Column) -> Column:
        """Return a value's failure count, given its row count and whether it exists in the parent relation."""


@dataclass(frozen=True)
class RowRule(Check):
    """Checks that no row matches the SQL predicate `broken_when`."""

    name: str
    broken_when: str

    def violations(self, relations: Relations) -> DataFrame:
        return relations[self.relation].filter(self.broken_when)

    def suspect(self) -> Column:
        return F.when(F.expr(self.broken_when), "")

    def summary(self) -> Column:
        """Return an aggregate expression that counts failing rows."""
        return F.count_if(F.expr(self.broken_when))


def not_null(relation: str, column: str) -> RowRule:
    """Build a check that the column contains no nulls."""
    return RowRule(relation, column, "not_null", f"{column} IS NULL")


@dataclass(frozen=True)
class Unique(Check):
    """Checks that a column has no duplicates. Set `is_long` for keys that are much cheaper to shuffle as hashes."""

    is_long: bool = False
    name = "unique"

    def violations(self, relations: Relations) -> DataFrame:
        non_null_df = relations[self.relation].filter(F.col(self.column).isNotNull())
        return _value_counts(non_null_df, self.column).filter("row_count > 1")

    def summary(self) -> Column:
        """Return an aggregate expression for an order-independent checksum, using two 64-bit hashes per value."""
        text = F.col(self.column).cast("string")
        return F.struct(
            F.count(text),
            *(
                F.sum(F.xxhash64(F.lit(seed), text).cast("decimal(28,0)"))
                for seed in (1, 2)
            ),
        )


@dataclass(frozen=True)
class AcceptedValues(ValueCountCheck):
    """Checks that a column contains only the given values."""

    values: Sequence[str]
    name = "accepted_values"

    def violations(self, relations: Relations) -> DataFrame:
        return _value_counts(
            relations[self.relation].filter(self.suspect().isNotNull()), self.column
        )

    def suspect(self) -> Column:
        value = F.col(self.column)
        return F.when(~value.isin(*self.values), value)

    def failures(self, row_count: Column, in_parent: Column) -> Column:
        return F.lit(1)


@dataclass(frozen=True)
class Relationship(ValueCountCheck):
    """Checks referential integrity: every value must exist in the parent column, which must have the same type."""

    parent: str
    parent_column: str
    name = "relationships"

    def violations(self, relations: Relations) -> DataFrame:
        non_null_df = relations[self.relation].filter(F.col(self.column).isNotNull())
        parent_keys = (
            relations[self.parent]
            .select(F.col(self.parent_column).alias(self.column))
            .distinct()
        )
        return lookup_join(non_null_df, parent_keys, [self.column], "left_anti")

    def failures(self, row_count: Column, in_parent: Column) -> Column:
        return F.when(~in_parent, row_count)


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("row_count"))


class CheckRunner:
    """Runs checks and computes exact failure counts with minimal shuffling. Thread-safe.

    Row rules are counted in one scan. Accepted-value and foreign key checks share one aggregation, which combines
    map-side and matches child keys to parent keys without a join. A key that is unchanged across several relations
    is checked for duplicates only once: the scan also computes a checksum to verify that its values are the same.
    """

    def __init__(self, relations: Relations) -> None:
        self._relations = relations
        self._first_tallies: dict[str, tuple[Unique, Future[dict], Future[int]]] = {}
        self._lock = Lock()

    def run(self, checks: Sequence[Check]) -> list[Row]:
        """Return one row per check with `relation`, `column_name`, `check_name`, `failures` and `passed`."""
        jobs = []
        for name in dict.fromkeys(check.relation for check in checks):
            by_strategy = defaultdict(list)
            for check in (check for check in checks if check.relation == name):
                by_strategy[self._way_to_count(check)].append(check)
            jobs += [
                partial(strategy, self._relations[name], batch)
                for strategy, batch in by_strategy.items()
            ]
        counts = (
            run_concurrently(self._relations[checks[0].relation].sparkSession, jobs)
            if checks
            else []
        )
        failures = ChainMap(*counts)
        return [
            _CheckResult(c.relation, c.column, c.name, failures[c], not failures[c])
            for c in checks
        ]

    def _way_to_count(
        self, check: Check
    ) -> Callable[[DataFrame, list], dict[Check, int]]:
        if isinstance(check, ValueCountCheck):
            return self._tally
        return (
            self._confirm_hashes
            if isinstance(check, Unique) and check.is_long
            else self._scan
        )

    def _scan(self, df: DataFrame, checks: list[RowRule | Unique]) -> dict[Check, int]:
        def compute_summaries() -> dict[Check, Row | int]:
            return dict(
                zip(checks, df.agg(*(check.summary() for check in checks)).first())
            )

        unique_checks = [check for check in checks if isinstance(check, Unique)]
        with JobPool(df.sparkSession) as pool:
            summaries = pool.submit(compute_summaries)
            for key in unique_checks:
                with self._lock:
                    if key.column not in self._first_tallies:
                        count_future = pool.submit(
                            lambda check: check.violations(self._relations).count(), key
                        )
                        self._first_tallies[key.column] = key, summaries, count_future
        return summaries.result() | {
            key: self._repeats(key, summaries.result()[key]) for key in unique_checks
        }

    def _repeats(self, key: Unique, checksum: Row) -> int:
        cached_check, summaries, count_future = self._first_tallies[key.column]
        return (
            count_future.result()
            if summaries.result()[cached_check] == checksum
            else key.violations(self._relations).count()
        )

    def _confirm_hashes(self, df: DataFrame, checks: list[Unique]) -> dict[Check, int]:
        """Count duplicate keys by shuffling 8-byte hashes, then comparing only the keys that share a hash."""

        def count_duplicates(check: Unique) -> int:
            hashed = df.select(
                check.column, F.xxhash64(check.column).alias("_hash")
            ).dropna()
            with temporarily_stored(
                find_duplicate_keys(hashed, ["_hash"]), df.sparkSession
            ) as duplicate_hashes:
                if duplicate_hashes.isEmpty():
                    return 0
                candidates = lookup_join(
                    hashed, duplicate_hashes, ["_hash"], "left_semi"
                )
                return check.violations({check.relation: candidates}).count()

        return {check: count_duplicates(check) for check in checks}

    def _tally(self, df: DataFrame, checks: list[ValueCountCheck]) -> dict[Check, int]:
        def tag_value(check_index: int, value: Column, is_parent: bool) -> Column:
            fields = {
                "number": F.lit(check_index),
                "value": value.cast("string"),
                "is_parent": F.lit(is_parent),
            }
            return F.struct(*(field.alias(name) for name, field in fields.items()))

        scans = [
            df.select(
                F.inline(
                    F.array(
                        *(
                            tag_value(i, check.suspect(), False)
                            for i, check in enumerate(checks)
                        )
                    )
                )
            )
        ]
        for i, check in enumerate(checks):
            if isinstance(check, Relationship):
                parent_keys = F.inline(
                    F.array(tag_value(i, F.col(check.parent_column), True))
                )
                scans.append(self._relations[check.parent].select(parent_keys))
        value_counts = (
            reduce(DataFrame.union, scans)
            .filter("value IS NOT NULL")
            .groupBy("number", "value")
            .agg(
                F.count_if(~F.col("is_parent")).alias("rows"),
                F.bool_or("is_parent").alias("in_parent"),
            )
        )
        failures = (
            check.failures(F.col("rows"), F.col("in_parent")) for check in checks
        )
        totals = value_counts.agg(
            *(
                F.sum(F.when(F.col("number") == i, count))
                for i, count in enumerate(failures)
            )
        )
        return {check: total or 0 for check, total in zip(checks, totals.first())}


def build_check_report(spark: SparkSession, results: Sequence[Row]) -> DataFrame:
    """Convert `CheckRunner` results to a DataFrame."""
    return spark.createDataFrame(
        pa.Table.from_pylist([result.asDict() for result in results])
    )


def run_checks(relations: Relations, checks: Sequence[Check]) -> DataFrame:
    """Run one or more checks and return a report with one row per check."""
    return build_check_report(
        relations[checks[0].relation].sparkSession, CheckRunner(relations).run(checks)
    )
