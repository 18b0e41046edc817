"""Registry of standalone queries by name. Each takes a SparkSession and the directory of source tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lodgemart.learning import queries as learning
from lodgemart.models import queries as models
from lodgemart.plans import queries as plans
from lodgemart.quality import queries as quality
from lodgemart.reports import queries as reports
from lodgemart.sources import queries as sources
from lodgemart.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (sources, models, plans, quality, reports, streaming, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
