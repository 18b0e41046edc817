"""Predict cancellation probability from features available at booking time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.dates import as_date
from lodgemart.models.bookings import STAY_STATUSES
from lodgemart.operators.dedupe import filter_unique_key_rows
from lodgemart.sources.scratch import temporarily_stored

# Feature hashing handles unseen or invalid channel codes without a vocabulary.
CHANNEL_HASH_BUCKETS = 1024


def get_labelled_bookings(bookings: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Return bookings with a unique id, creation and check-in dates and a known outcome, labelled in `cancelled`."""
    with_outcome = bookings.filter(
        F.col("booking_status").isin(*STAY_STATUSES, "cancelled")
    )
    valid_bookings = filter_unique_key_rows(
        with_outcome.filter("created_at IS NOT NULL AND check_in_date IS NOT NULL"),
        duplicate_ids,
    )
    return valid_bookings.withColumn(
        "cancelled", F.col("booking_status") == "cancelled"
    )


def _feature_columns() -> dict[str, Column]:
    def signed_log1p(days: Column) -> Column:
        return F.coalesce(F.signum(days) * F.log1p(F.abs(days)), F.lit(0.0))

    return {
        "_channel": F.trim("channel_code"),
        "_lead": signed_log1p(F.datediff("check_in_date", as_date("created_at"))),
        "_length": signed_log1p(F.datediff("check_out_date", "check_in_date")),
    }


@dataclass(frozen=True)
class CancellationModel:
    """A logistic regression on channel, lead time and length of stay."""

    pipeline: PipelineModel | None

    @classmethod
    def fit(cls, labelled_bookings: DataFrame) -> CancellationModel:
        """Fit on labelled bookings. The model is left untrained unless both classes are present.

        Bookings with identical features and label are aggregated into one weighted row, so the solver
        iterates over a table whose size doesn't grow with the number of bookings.
        """
        features = [value.alias(name) for name, value in _feature_columns().items()]
        weighted_examples = labelled_bookings.groupBy(
            *features, F.col("cancelled").cast("double").alias("label")
        ).count()
        stages = [
            FeatureHasher(
                numFeatures=CHANNEL_HASH_BUCKETS,
                inputCols=["_channel"],
                outputCol="_slot",
            ),
            VectorAssembler(
                inputCols=["_slot", "_lead", "_length"], outputCol="features"
            ),
            LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4),
        ]
        with temporarily_stored(
            weighted_examples, labelled_bookings.sparkSession
        ) as training_df:
            return cls(
                Pipeline(stages=stages).fit(training_df)
                if training_df.select("label").distinct().count() > 1
                else None
            )

    def score(self, bookings: DataFrame) -> DataFrame:
        """Add the cancellation probability to staged bookings as `risk`, or 0.5 if the model is untrained."""
        if self.pipeline is None:
            return bookings.withColumn("risk", F.lit(0.5))
        scored = self.pipeline.transform(bookings.withColumns(_feature_columns()))
        return scored.select(
            *bookings.columns, vector_to_array("probability")[1].alias("risk")
        )
