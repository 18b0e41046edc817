"""Warehouse table definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodgemart.models.facts import Dimensions
from lodgemart.operators.incremental import KeyedTable
from lodgemart.sources.warehouse import Table, Warehouse

MARTS = "marts"

DIM_PROPERTY = Table(MARTS, "dim_property")
DIM_CHANNEL = Table(MARTS, "dim_channel")
DIM_GUEST = Table(MARTS, "dim_guest")
DIM_DATE = Table(MARTS, "dim_date")
# Bookings are looked up by id and the daily fact is filtered by date. Neither layout requires a shuffle.
FCT_BOOKINGS = KeyedTable(
    Table(MARTS, "fct_bookings", order_by="booking_id"), ("booking_id",)
)
FCT_OCCUPANCY_DAILY = Table(
    MARTS, "fct_occupancy_daily", "date_key div 100", rebalance=False
)

_DIMENSIONS = (DIM_PROPERTY, DIM_CHANNEL, DIM_GUEST, DIM_DATE)


def read_dimensions(warehouse: Warehouse) -> Dimensions:
    """Read the published dimension tables."""
    return Dimensions(*map(warehouse.read, _DIMENSIONS))


def read_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the dimension and fact tables that have been published, keyed by table name."""
    marts = {
        table.name: warehouse.read(table)
        for table in (*_DIMENSIONS, FCT_OCCUPANCY_DAILY)
        if table in warehouse
    }
    if FCT_BOOKINGS.base in warehouse:
        marts[FCT_BOOKINGS.base.name] = FCT_BOOKINGS.read(warehouse)
    return marts


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register the DataFrame as a temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df
