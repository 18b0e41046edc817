"""Cluster listings by occupancy level and seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.dates import DateRange
from lodgemart.models.calendars import count_nights_per_month
from lodgemart.sources.scratch import materialize


def build_occupancy_profiles(bookings: DataFrame, year: int) -> DataFrame:
    """Return total `nights` and a `profile` of twelve monthly occupancy rates for each property occupied in `year`."""
    monthly_nights = count_nights_per_month(
        bookings, DateRange(date(year, 1, 1), date(year, 12, 31))
    )
    occupancy = F.col("nights") / F.dayofmonth(F.last_day("month"))
    monthly_occupancy = (
        F.max(F.when(F.month("month") == month, occupancy).otherwise(0.0))
        for month in range(1, 13)
    )
    return monthly_nights.groupBy("property_id").agg(
        F.sum("nights").alias("nights"), F.array(*monthly_occupancy).alias("profile")
    )


def segment_listings(
    bookings: DataFrame, year: int, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster the occupancy profiles with k-means. Segments are numbered from 0 in ascending order of occupancy."""
    profiles = materialize(build_occupancy_profiles(bookings, year)).withColumn(
        "features", array_to_vector("profile")
    )
    if profiles.isEmpty():
        return profiles.select("property_id", "nights", F.lit(0).alias("segment"))
    # The block solver fails when there are fewer distinct profiles than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3, solver="row").fit(
        profiles
    )
    sorted_clusters = sorted(
        (center.sum(), cluster) for cluster, center in enumerate(model.clusterCenters())
    )
    segment = (
        F.array_position(
            F.lit([cluster for _, cluster in sorted_clusters]), F.col("prediction")
        )
        - 1
    )
    return model.transform(profiles).select(
        "property_id", "nights", segment.cast("int").alias("segment")
    )
