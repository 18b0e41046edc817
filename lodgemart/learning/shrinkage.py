"""Shrinkage estimators for groups with few observations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgemart.functions.columns import ColumnOrName


def shrunk_mean(
    total: ColumnOrName, count: ColumnOrName, prior: Column | float, strength: float
) -> Column:
    """Return the mean shrunk toward `prior` by `strength` pseudo-observations, or the prior if there is no data."""
    return (F.coalesce(total, F.lit(0)) + prior * strength) / (
        F.coalesce(count, F.lit(0)) + strength
    )
