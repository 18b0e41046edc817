"""SCD Type 2 listing history, used to attribute revenue to the listing version valid at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.models.staging import stage_properties
from lodgemart.operators.dedupe import deduplicate_by_key
from lodgemart.operators.history import (
    CAPTURED_AT,
    CAPTURES_PER_PASS,
    ScdConfig,
    batch_capture_times,
    replay_captures,
)

# The source's updated_at is unreliable for change detection: it can advance without a data change, and vice versa.
LISTING_SCD_CONFIG = ScdConfig(
    "property_id",
    checked=("property_name", "status", "nightly_rate", "city", "bedrooms"),
)


def build_listing_history(
    captures: DataFrame, captures_per_pass: int = CAPTURES_PER_PASS
) -> DataFrame:
    """Build the listing history from scratch by replaying all raw captures of the listing source."""
    staged_captures = stage_properties(
        deduplicate_by_key(captures, [LISTING_SCD_CONFIG.key, CAPTURED_AT])
    )
    return replay_captures(
        None,
        staged_captures,
        batch_capture_times(captures, captures_per_pass),
        LISTING_SCD_CONFIG,
    )


def cast_validity_to_string(versions: DataFrame) -> DataFrame:
    """Cast the validity timestamps to strings for clients such as pandas that can't represent the year 9999."""
    return versions.withColumns(
        {name: F.col(name).cast("string") for name in ("valid_from", "valid_to")}
    )
