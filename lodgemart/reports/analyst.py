"""SQL access to the published star schema, and common analyst queries."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.models.catalog import register_temp_view, read_marts
from lodgemart.sources.warehouse import TableNotFoundError, Warehouse

CHANNEL_REVENUE = """
    SELECT channel_name, sum(stays) AS bookings, CAST(sum(net) AS DECIMAL(22, 2)) AS net_revenue
    FROM (
        SELECT channel_key, count(*) AS stays, sum(net_revenue) AS net
        FROM fct_bookings
        WHERE booking_status IN ('confirmed', 'completed')
        GROUP BY channel_key
    )
    JOIN (SELECT DISTINCT channel_key, channel_name FROM dim_channel) USING (channel_key)
    GROUP BY channel_name
    ORDER BY net_revenue DESC NULLS FIRST
"""

MONTHLY_OCCUPANCY = """
    SELECT property_id, format_string('%04d-%02d', year, month) AS month,
           CAST(100.0 * occupied / days AS DECIMAL(4, 1)) AS occupancy_pct
    FROM (
        SELECT property_key, year, month, count_if(is_occupied) AS occupied, count(*) AS days
        FROM fct_occupancy_daily JOIN dim_date USING (date_key)
        GROUP BY ALL
    )
    JOIN dim_property USING (property_key)
"""

TOP_OCCUPANCY_MONTHS = f"{MONTHLY_OCCUPANCY} ORDER BY occupancy_pct DESC, property_id, month LIMIT CAST(:places AS INT)"

_VERSION_REVENUE = """
    SELECT property_key, property_id, nightly_rate, date(version.valid_from) AS valid_from,
           date(valid_to) AS valid_to, coalesce(bookings, 0) AS bookings, net_revenue
    FROM dim_property AS version
    LEFT JOIN (
        SELECT property_key, count(*) AS bookings, sum(net_revenue) AS net_revenue
        FROM fct_bookings
        WHERE {facts}
        GROUP BY property_key
    ) USING (property_key)
"""

RATE_VERSION_REVENUE = _VERSION_REVENUE.format(facts="property_key IS NOT NULL")

_LISTING_FILTER = "property_key IN (SELECT property_key FROM dim_property WHERE property_id = :property_id)"
LISTING_RATE_HISTORY = f"""{_VERSION_REVENUE.format(facts=_LISTING_FILTER)}
    WHERE property_id = :property_id
    ORDER BY version.valid_from
"""

# Pre-aggregate the fact before each join to limit skew: a hot guest key shrinks to a few rows per listing, then a hot
# listing key to a few per country. Deduplicate guests, which can have several rows in an unrepaired warehouse.
REVENUE_BY_ORIGIN = """
    WITH per_guest AS (
        SELECT guest_key, property_key, year, is_weekend,
               count(*) AS bookings, sum(nights) AS nights, sum(net_revenue) AS net
        FROM fct_bookings JOIN dim_date ON date_key = check_in_date_key
        WHERE booking_status IN ('confirmed', 'completed')
        GROUP BY ALL
    ), per_country AS (
        SELECT country, property_key, year, is_weekend,
               sum(bookings) AS bookings, sum(nights) AS nights, sum(net) AS net
        FROM per_guest
        JOIN (
            SELECT guest_key, min(country) AS country FROM dim_guest WHERE guest_id IS NOT NULL GROUP BY guest_key
        ) USING (guest_key)
        GROUP BY ALL
    )
    SELECT country, city, year, is_weekend,
           sum(bookings) AS bookings, sum(nights) AS nights, CAST(sum(net) AS DECIMAL(22, 2)) AS net_revenue
    FROM per_country JOIN dim_property USING (property_key)
    GROUP BY ALL
"""

ANALYST_QUERIES = {
    "channel_revenue": CHANNEL_REVENUE,
    "fullest_months": TOP_OCCUPANCY_MONTHS,
    "listing_rate_history": LISTING_RATE_HISTORY,
    "revenue_by_origin": REVENUE_BY_ORIGIN,
}
STANDARD_REPORTS = {
    "revenue_by_channel": CHANNEL_REVENUE,
    "monthly_occupancy": MONTHLY_OCCUPANCY,
    "revenue_by_rate_version": RATE_VERSION_REVENUE,
}


def query_marts(warehouse: Warehouse, sql: str, **parameters: object) -> DataFrame:
    """Run a SQL query against the marts, binding `parameters` to its `:name` markers."""
    _register_mart_views(warehouse)
    return warehouse.spark.sql(sql, args=parameters)


def run_standard_reports(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Run the three standard reports on one release of the marts and union them, labeled by a `report` column."""
    _register_mart_views(Warehouse(spark, warehouse_root))
    reports = (
        spark.sql(sql).withColumn("report", F.lit(name))
        for name, sql in STANDARD_REPORTS.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), reports
    ).select(
        *(
            "report",
            "channel_name",
            "property_id",
            "month",
            "property_key",
            "nightly_rate",
            "valid_from",
            "valid_to",
        ),
        *("bookings", "net_revenue", "occupancy_pct"),
    )


def _register_mart_views(warehouse: Warehouse) -> None:
    marts = read_marts(warehouse)
    if not marts:
        raise TableNotFoundError(f"{warehouse.root} holds no marts; build them first")
    for name, df in marts.items():
        register_temp_view(df, name)
