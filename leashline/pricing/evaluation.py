"""Surge model evaluation: holdout metrics, cross-validation, revenue impact and coefficients."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, xxhash64

from leashline.functions.numeric import holds, percent, total
from leashline.operators.metrics import (
    cv_summary_aggs,
    holdout_error_aggs,
    mae,
    with_cv_summary,
)
from leashline.operators.moments import Moments
from leashline.operators.ordering import report_row_number
from leashline.operators.ridge import RidgeModel, predict_with_models
from leashline.operators.splits import fold_starts, split_by_row, with_fold
from leashline.pricing.features import FEATURES, LABEL, PricingHistory
from leashline.pricing.model import (
    RIDGE_PENALTY,
    SurgeModel,
    compute_cumulative_moments,
)
from leashline.sources.formats import create_local_table

CANDIDATE_PENALTIES = (0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0)


def holdout_predictions(history: PricingHistory, model: SurgeModel) -> DataFrame:
    """Return the test rows with their features, `actual` surge, training-mean baseline and prediction."""
    return model.predict(history.test_rows()).withColumns(
        {"actual": col(LABEL), "baseline": lit(model.ridge.intercept)}
    )


def holdout_metrics(history: PricingHistory, model: SurgeModel) -> DataFrame:
    """Return one row with the split sizes, model and baseline errors, and revenue lift."""
    return holdout_predictions(history, model).agg(
        lit(history.train_size).cast("long").alias("train_rows"),
        count("*").alias("test_rows"),
        lit(len(FEATURES)).alias("n_features"),
        *holdout_error_aggs(),
        _revenue_lift_pct().alias("revenue_lift_pct"),
    )


def with_inspection_sample(predictions_df: DataFrame, size: int = 200) -> DataFrame:
    """Add `in_sample`, true for a uniform sample of `size` rows. Sampling is hash-based, so it is deterministic."""
    sample_key = struct(xxhash64("row_index").alias("lot"), "row_index")
    cutoff_df = (
        predictions_df.select(sample_key.alias("draw"))
        .orderBy("draw")
        .limit(size)
        .agg(F.max("draw"))
    )
    return predictions_df.withColumn(
        "in_sample", holds(sample_key <= cutoff_df.scalar())
    )


def revenue_impact(predictions_df: DataFrame) -> DataFrame:
    """Compute test set revenue at base, predicted and actual prices, assuming price does not affect demand."""
    return predictions_df.agg(
        count("*").alias("test_rows"),
        total("base_price").alias("flat_revenue"),
        _total_revenue("predicted").alias("model_revenue"),
        _total_revenue("actual").alias("actual_revenue"),
        _revenue_lift_pct().alias("model_lift_pct"),
    )


def coefficients(model: SurgeModel) -> DataFrame:
    """Return the change in surge per standard deviation of each feature, ranked in descending order."""
    ridge = model.ridge
    coefficient = col("coefficient")
    coefficients_df = create_local_table(
        model.prior.sparkSession,
        zip(ridge.features, ridge.coefficients),
        "feature string, coefficient double",
    )
    return coefficients_df.withColumns(
        {
            "direction": when(coefficient > 0, "up").otherwise("down"),
            "position": report_row_number(coefficient.desc(), "feature"),
            "intercept": lit(ridge.intercept),
        }
    )


def standardized_features(history: PricingHistory, model: SurgeModel) -> DataFrame:
    """Return every row's features as z-scores, using training set statistics only."""
    z_scores = [
        z_score.alias(f"z_{name}") for name, z_score in model.ridge.z_scores().items()
    ]
    return history.with_features(split_by_row(history.numbered)).select(
        "row_index", "booking_id", "split", *z_scores
    )


def compute_fold_errors(
    history: PricingHistory, moments: Mapping[int, Moments], alphas: Sequence[float]
) -> DataFrame:
    """Compute the test MAE for every fold and penalty in a single pass.

    `moments` is the output of `compute_cumulative_moments` for the first test row index of each fold.
    """
    models = {
        (fold, start, float(alpha)): RidgeModel.fit(
            moments[start], FEATURES, LABEL, alpha
        )
        for fold, start in enumerate(fold_starts(history.numbered.size))
        for alpha in alphas
    }
    features_df = history.with_features(with_fold(history.numbered))
    predictions_df = predict_with_models(
        features_df, models, "fold int, train_rows bigint, alpha double"
    )
    return predictions_df.groupBy("alpha", "fold", "train_rows").agg(
        count("*").alias("test_rows"), mae(LABEL, "predicted").alias("mae")
    )


def cross_validate(history: PricingHistory, alpha: float = RIDGE_PENALTY) -> DataFrame:
    """Return one row per expanding-window fold, each scaled and fitted independently."""
    moments = compute_cumulative_moments(history, fold_starts(history.numbered.size))
    return with_cv_summary(compute_fold_errors(history, moments, [alpha]).drop("alpha"))


def search_penalties(
    history: PricingHistory, alphas: Sequence[float] = CANDIDATE_PENALTIES
) -> DataFrame:
    """Cross-validate each penalty and flag the best, breaking ties by the smaller penalty."""
    moments = compute_cumulative_moments(history, fold_starts(history.numbered.size))
    scores_df = (
        compute_fold_errors(history, moments, alphas)
        .groupBy("alpha")
        .agg(*cv_summary_aggs())
    )
    return scores_df.withColumn("is_best", report_row_number("cv_mae", "alpha") == 1)


def _total_revenue(surge_col: str) -> Column:
    return total(col("base_price") * col(surge_col))


def _revenue_lift_pct() -> Column:
    flat_revenue = total("base_price")
    return percent(_total_revenue("predicted") - flat_revenue, flat_revenue)
