"""Ridge regression for many folds and penalties from a single aggregation.

Moments are sufficient statistics for a ridge fit. Once Spark has aggregated them, each fold, penalty
and feature subset only requires solving a linear system with one equation per feature, whereas
MLlib's LinearRegression would rescan the table for every fit.
"""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from leashline.operators.moments import Moments
from leashline.sources.formats import create_local_table, write_json

_MODEL_SCHEMA = (
    "features array<string>, means array<double>, scales array<double>, "
    "coefficients array<double>, intercept double"
)


@dataclass(frozen=True)
class RidgeModel:
    """A linear model on standardized features. The intercept is the mean training label."""

    features: list[str]
    means: list[float]
    scales: list[float]
    coefficients: list[float]
    intercept: float

    @classmethod
    def fit(
        cls, moments: Moments, features: Sequence[str], label: str, alpha: float
    ) -> "RidgeModel":
        """Minimize the sum of squared errors plus `alpha` times the sum of squared coefficients.

        `alpha` must be positive to guarantee a unique solution when features are
        collinear. A constant feature gets scale 1 and coefficient 0.
        """
        if alpha <= 0:
            raise ValueError(f"the ridge penalty must be positive, got {alpha}")
        stats = moments.of([*features, label])
        scatter = np.where(np.outer(stats.varies, stats.varies), stats.scatter, 0.0)
        scales = np.where(stats.varies, np.sqrt(np.diag(scatter) / stats.size), 1.0)[
            :-1
        ]
        regularized_gram = scatter[:-1, :-1] / np.outer(
            scales, scales
        ) + alpha * np.eye(len(features))
        coefficients = (
            np.linalg.solve(regularized_gram, scatter[:-1, -1] / scales) + 0.0
        )
        *means, intercept = stats.means.tolist()
        return cls(
            list(features), means, scales.tolist(), coefficients.tolist(), intercept
        )

    def z_scores(self) -> dict[str, Column]:
        """Return each feature standardized by its training mean and population standard deviation."""
        scaling_params = zip(self.features, self.means, self.scales)
        return {
            name: (col(name) - mean) / scale for name, mean, scale in scaling_params
        }

    def unscaled(self) -> tuple[float, list[float]]:
        """Return the intercept and slopes of the equivalent model on unstandardized features."""
        slopes = np.divide(self.coefficients, self.scales)
        return self.intercept - float(slopes @ self.means), slopes.tolist()

    def prediction(self) -> Column:
        offset, slopes = self.unscaled()
        return sum(
            (col(name) * slope for name, slope in zip(self.features, slopes)),
            lit(offset),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(create_local_table(spark, [astuple(self)], _MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RidgeModel":
        return cls(
            *spark.read.json(path, schema=_MODEL_SCHEMA, mode="FAILFAST").first()
        )


def predict_with_models(
    df: DataFrame, models: Mapping[tuple, RidgeModel], key_schema: str
) -> DataFrame:
    """Score rows with multiple models at once, adding `predicted` and `baseline` (the training mean).

    `key_schema` describes the fields of the keys in `models`. Fields that are also columns of `df` are the
    join keys, and the rest are added to the output. Each row is scored by every model it matches.
    """
    models_df = create_local_table(
        df.sparkSession,
        [(*key, model.intercept, *model.unscaled()) for key, model in models.items()],
        f"{key_schema}, baseline double, offset double, slopes array<double>",
    )
    features = next((model.features for model in models.values()), [])
    slopes = col("slopes")
    predicted = sum(
        (col(name) * slopes[index] for index, name in enumerate(features)),
        col("offset"),
    )
    joined_df = df.join(
        broadcast(models_df), [name for name in models_df.columns if name in df.columns]
    )
    return joined_df.withColumn("predicted", predicted).drop("offset", "slopes")
