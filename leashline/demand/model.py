"""The demand model: gradient-boosted trees bundled with the prior used in training."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, greatest, lit, when

from leashline import rules
from leashline.demand.features import (
    FEATURES,
    LABEL,
    PRIOR,
    DemandHistory,
    with_features,
)
from leashline.functions.numeric import round_exact
from leashline.operators.boosting import (
    BoostingSettings,
    fit_boosted_trees,
    with_prediction,
)
from leashline.operators.splits import TRAIN, in_split
from leashline.sources import storage
from leashline.sources.artifacts import write_metrics
from leashline.sources.releases import ReleaseStore
from leashline.sources.workspace import materialize

# Hyperparameters for the published model, and a cheaper set for the cross-validation folds.
MODEL_SETTINGS = BoostingSettings(
    trees=300, depth=4, rate=0.05, subsample=0.8, min_leaf_rows=5
)
CV_MODEL_SETTINGS = BoostingSettings(trees=200, depth=4, rate=0.05)


def demand_level(booking_count: Column) -> Column:
    return (
        when(booking_count >= rules.HIGH_DEMAND_THRESHOLD, "high")
        .when(booking_count >= rules.MEDIUM_DEMAND_THRESHOLD, "medium")
        .otherwise("low")
    )


@dataclass(frozen=True)
class DemandModel:
    trees: PipelineModel
    prior: DataFrame
    training_mean: float

    @classmethod
    def fit(
        cls, history: DemandHistory, settings: BoostingSettings = MODEL_SETTINGS
    ) -> "DemandModel":
        train_df = history.rows.where(in_split(TRAIN))
        trees = fit_boosted_trees(train_df, FEATURES, LABEL, settings)
        return cls(trees, history.prior, train_df.agg(avg(LABEL)).first()[0])

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add a `predicted` column, clipped at 0. Requires all feature columns."""
        return with_prediction(self.trees, features_df).withColumn(
            "predicted", greatest("predicted", lit(0.0))
        )

    def forecast(
        self, slots: DataFrame, fallback_prior: float | None = None
    ) -> DataFrame:
        """Forecast demand without a shuffle. Requires hour_of_day, day_of_week, month and year.

        Adds the prior used, `predicted_bookings` rounded to two decimals, and `demand_level`. An optional
        `hist_avg_bookings` input column overrides the prior; its nulls are imputed with the mean training label.
        """
        predictions = self.predict(
            with_features(
                PRIOR.fill_own(slots, self.training_mean), self.prior, fallback_prior
            )
        )
        rounded_prediction = round_exact(col("predicted"), 2).alias(
            "predicted_bookings"
        )
        result = predictions.select(
            *slots.drop(PRIOR.column).columns, PRIOR.column, rounded_prediction
        )
        return result.withColumn(
            "demand_level", demand_level(col("predicted_bookings"))
        )

    def forecast_many(self, df: DataFrame) -> DataFrame:
        """Run `forecast` on a large table by scoring each distinct input once and joining the results back."""
        df = PRIOR.fill_own(df, self.training_mean)
        prior_cols = [PRIOR.column] if PRIOR.column in df.columns else []
        join_keys = ["hour_of_day", "day_of_week", "month", "year", *prior_cols]
        forecasts = materialize(self.forecast(df.select(join_keys).distinct()))
        return df.join(forecasts, join_keys).select(
            *df.columns, *forecasts.drop(*join_keys).columns
        )

    def save(self, model_dir: str, metrics: DataFrame | None = None) -> None:
        """Publish a new model version in `model_dir`. The previous version stays current until publishing succeeds."""
        spark = self.prior.sparkSession
        with ReleaseStore(spark, model_dir).publishing() as version_dir:
            self.trees.save(f"{version_dir}/model")
            PRIOR.save(self.prior, version_dir)
            storage.write_text(
                spark, f"{version_dir}/training_mean.txt", repr(self.training_mean)
            )
            if metrics is not None:
                write_metrics(
                    metrics,
                    version_dir,
                    "gradient-boosted regression trees",
                    LABEL,
                    FEATURES,
                    places=3,
                )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DemandModel":
        version_dir = ReleaseStore(spark, model_dir).current()
        training_mean = float(
            storage.read_text(spark, f"{version_dir}/training_mean.txt")
        )
        return cls(
            PipelineModel.load(f"{version_dir}/model"),
            PRIOR.load(spark, version_dir),
            training_mean,
        )
