"""The surge model: a ridge regression bundled with the prior it was trained on."""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leashline.functions.calendar import time_flags
from leashline.functions.numeric import bucket_index
from leashline.operators.moments import Moments, compute_weighted_group_moments
from leashline.operators.ridge import RidgeModel
from leashline.pricing.features import (
    FEATURES,
    LABEL,
    PRIOR,
    PricingHistory,
    aggregate_weighted_inputs,
    with_features,
)
from leashline.pricing.tariff import price_tier, with_price
from leashline.sources.artifacts import write_metrics
from leashline.sources.releases import ReleaseStore

RIDGE_PENALTY = 1.0


def compute_cumulative_moments(
    history: PricingHistory, cutoffs: Iterable[int]
) -> dict[int, Moments]:
    """Compute the moments of all rows before each row index in `cutoffs`, in a single pass."""
    cutoffs = sorted(set(cutoffs))
    if not cutoffs:
        return {}
    if cutoffs[0] < 1:
        raise ValueError("there are no rows to train on")
    row_index = col("row_index")
    train_df = history.numbered.rows.where(row_index < cutoffs[-1])
    weighted_df = aggregate_weighted_inputs(
        train_df.withColumn("segment", bucket_index(row_index, cutoffs)), "segment"
    )
    segment_moments = compute_weighted_group_moments(
        history.with_features(weighted_df), col("segment"), [*FEATURES, LABEL], "weight"
    )
    return dict(
        zip(
            cutoffs,
            accumulate(
                (segment_moments[index] for index in range(len(cutoffs))), operator.add
            ),
        )
    )


@dataclass(frozen=True)
class SurgeModel:
    ridge: RidgeModel
    prior: DataFrame

    @classmethod
    def fit(cls, history: PricingHistory, alpha: float = RIDGE_PENALTY) -> "SurgeModel":
        moments = compute_cumulative_moments(history, [history.train_size])
        return cls(
            RidgeModel.fit(moments[history.train_size], FEATURES, LABEL, alpha),
            history.prior,
        )

    def predict(self, df: DataFrame, fallback_prior: float | None = None) -> DataFrame:
        """Add the features and the unclipped surge, `predicted`, to a DataFrame containing the input columns.

        If `df` already has `hist_avg_surge`, it is used, with nulls imputed by the mean training label.
        """
        features_df = with_features(
            PRIOR.fill_own(df, self.ridge.intercept), self.prior, fallback_prior
        )
        return features_df.withColumn("predicted", self.ridge.prediction())

    def price(
        self, slots_df: DataFrame, fallback_prior: float | None = None
    ) -> DataFrame:
        """Add `surge_multiplier`, `final_price` and `pricing_tier`, without a shuffle.

        `slots_df` may be batch or streaming. It must contain hour_of_day, day_of_week, month,
        service_type, zip_hour_demand and base_price (from the catalog or supplied by the caller).
        """
        flagged_df = slots_df.withColumns(
            time_flags(col("hour_of_day"), col("day_of_week"))
        )
        priced_df = with_price(
            self.predict(flagged_df, fallback_prior), col("predicted")
        )
        tier = price_tier(col("surge_multiplier")).alias("pricing_tier")
        return priced_df.select(
            *slots_df.columns, "surge_multiplier", "final_price", tier
        )

    def save(self, model_dir: str, metrics: DataFrame | None = None) -> None:
        """Publish a new version in `model_dir`. The previous version keeps serving until publishing succeeds."""
        with ReleaseStore(
            self.prior.sparkSession, model_dir
        ).publishing() as version_dir:
            self.write(version_dir, metrics)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SurgeModel":
        return cls.read(spark, ReleaseStore(spark, model_dir).current())

    def write(self, version_dir: str, metrics: DataFrame | None = None) -> None:
        """Write the model, its prior and optional metrics to `version_dir`."""
        self.ridge.save(self.prior.sparkSession, f"{version_dir}/model")
        PRIOR.save(self.prior, version_dir)
        if metrics is not None:
            write_metrics(
                metrics, version_dir, "ridge regression", LABEL, FEATURES, places=4
            )

    @classmethod
    def read(cls, spark: SparkSession, version_dir: str) -> "SurgeModel":
        return cls(
            RidgeModel.load(spark, f"{version_dir}/model"),
            PRIOR.load(spark, version_dir),
        )
