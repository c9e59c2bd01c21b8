"""Gradient-boosted regression trees with squared loss, using MLlib."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame

from leashline.sources.workspace import enable_checkpoints

# Enough bins to distinguish the priors of all 105 operating hours in a week.
_MAX_BINS = 128


@dataclass(frozen=True)
class BoostingSettings:
    """Training settings for gradient-boosted trees.

    `rate` is the learning rate: the fraction of the residual that each additional tree corrects.

    `partitions` is the number of training tasks. It also determines which rows are subsampled, so it is
    configured explicitly rather than derived from the data. Use about one partition per 200,000 rows.
    """

    trees: int
    depth: int
    rate: float
    subsample: float = 1.0
    min_leaf_rows: int = 1
    seed: int = 42
    partitions: int = 2


def fit_boosted_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    settings: BoostingSettings,
    weight: str | None = None,
) -> PipelineModel:
    """Fit a GBT regressor and return it in a pipeline with its feature assembler.

    MLlib subsamples by position within a partition. Rows are therefore partitioned and sorted by
    value, which makes training deterministic across input orders, cluster sizes and task retries.
    """
    target_cols = [label, weight] if weight else [label]
    sorted_df = df.repartition(
        settings.partitions, *features, label
    ).sortWithinPartitions(*features, *target_cols)

    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regressor = GBTRegressor(
        labelCol=label,
        predictionCol="predicted",
        maxIter=settings.trees,
        maxDepth=settings.depth,
        # MLlib fits each tree to the gradient of the squared loss, which is twice the residual.
        stepSize=settings.rate / 2,
        subsamplingRate=settings.subsample,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=_MAX_BINS,
        seed=settings.seed,
    )
    if weight:
        regressor.setWeightCol(weight)
    enable_checkpoints(df.sparkSession)
    train_df = (
        assembler.transform(sorted_df).select("features", *target_cols).checkpoint()
    )
    if train_df.isEmpty():
        raise ValueError("there are no rows to train on")
    return PipelineModel([assembler, regressor.fit(train_df)])


def with_prediction(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the model's prediction as a `predicted` column."""
    return model.transform(df).drop("features")


def get_feature_importances(model: PipelineModel) -> dict[str, float]:
    """Return each feature's share of the squared-error reduction across all tree splits."""
    assembler, gbt_model = model.stages
    return dict(
        zip(
            assembler.getInputCols(),
            gbt_model.featureImportances.toArray().tolist(),
            strict=True,
        )
    )
