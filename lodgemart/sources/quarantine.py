"""Quarantine tables that store rejected rows so they can be corrected at the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from lodgemart.sources.warehouse import TableVersion, Table, Warehouse


def quarantine_table(name: str) -> Table:
    """Return the quarantine table for a source or job."""
    return Table("quarantine", name)


def quarantine(
    warehouse: Warehouse,
    name: str,
    rejected_df: DataFrame,
    among: Column | str = "true",
) -> TableVersion:
    """Append `rejected_df` to a quarantine table, skipping rows already stored, and return the unpublished version.

    `among` is an optional predicate that limits the duplicate check to stored rows that could match.
    """
    table = quarantine_table(name)
    if table in warehouse:
        rejected_df = rejected_df.subtract(warehouse.read(table).filter(among))
    return warehouse.append(table, rejected_df)
