"""Pricing experiments: monthly retraining, boosted trees and additional features."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from leashline.functions.calendar import month_start, year_month
from leashline.operators.boosting import (
    BoostingSettings,
    fit_boosted_trees,
    with_prediction,
)
from leashline.operators.metrics import improvement_pct, mae, r2, rmse
from leashline.operators.moments import compute_weighted_group_moments
from leashline.operators.ordering import report_window_agg
from leashline.operators.ridge import RidgeModel, predict_with_models
from leashline.pricing.evaluation import holdout_predictions
from leashline.pricing.features import (
    FEATURES,
    LABEL,
    PRIOR,
    PricingHistory,
    aggregate_weighted_inputs,
    select_labelled_inputs,
    with_features,
)
from leashline.pricing.model import RIDGE_PENALTY, SurgeModel
from leashline.session import run_concurrently
from leashline.sources.workspace import materialize

# Surge is a product of a few calendar factors, so a small number of deep trees is enough.
CHALLENGER_SETTINGS = BoostingSettings(trees=10, depth=6, rate=0.5)


def monthly_backtest(
    bookings: DataFrame, warm_up_months: int = 12, alpha: float = RIDGE_PENALTY
) -> DataFrame:
    """Evaluate each month with a model, scaling and prior fitted on earlier months only.

    All monthly models are fitted from a single aggregation. Each month's pre-aggregated rows are
    replicated for every later month that trains on them; individual bookings are never replicated.
    """
    inputs_df = materialize(
        select_labelled_inputs(bookings).withColumn(
            "month_start", month_start("scheduled_at")
        )
    )
    weighted_df = materialize(aggregate_weighted_inputs(inputs_df, "month_start"))
    months = sorted(
        row.month_start
        for row in weighted_df.select("month_start").distinct().collect()
    )
    test_months = lit(months[warm_up_months:]).cast("array<date>")
    train_df = weighted_df.withColumn("test_month", explode(test_months)).where(
        "month_start < test_month"
    )

    priors_df = PRIOR.compute(train_df, "test_month", weight="weight")
    moments = compute_weighted_group_moments(
        with_features(train_df, priors_df),
        col("test_month"),
        [*FEATURES, LABEL],
        "weight",
    )
    models = {
        (month, train_moments.size): RidgeModel.fit(
            train_moments, FEATURES, LABEL, alpha
        )
        for month, train_moments in moments.items()
    }

    features_df = with_features(
        inputs_df.withColumnRenamed("month_start", "test_month"), priors_df
    )
    predictions_df = predict_with_models(
        features_df, models, "test_month date, train_rows bigint"
    )
    metrics_df = predictions_df.groupBy("test_month", "train_rows").agg(
        count("*").alias("test_rows"),
        mae(LABEL, "predicted").alias("mae"),
        rmse(LABEL, "predicted").alias("rmse"),
        mae(LABEL, "baseline").alias("baseline_mae"),
    )
    return metrics_df.select(year_month("test_month").alias("year_month"), "*").drop(
        "test_month"
    )


def compare_with_boosted_trees(
    history: PricingHistory, settings: BoostingSettings = CHALLENGER_SETTINGS
) -> DataFrame:
    """Return ridge and boosted tree predictions for each test row, using the same features for both models."""

    def fit_trees():
        weighted_df = history.with_features(
            materialize(aggregate_weighted_inputs(history.train_rows()))
        )
        # Cast means to float: their low-order bits depend on summation order and would break ties between splits.
        rounded_df = weighted_df.withColumns(
            {name: col(name).cast("float") for name in (LABEL, PRIOR.column)}
        )
        return fit_boosted_trees(rounded_df, FEATURES, LABEL, settings, weight="weight")

    ridge_model, boosted_model = run_concurrently(
        history.prior.sparkSession, lambda: SurgeModel.fit(history), fit_trees
    )
    ridge_predictions_df = holdout_predictions(history, ridge_model).withColumnRenamed(
        "predicted", "ridge_predicted"
    )
    return with_prediction(boosted_model, ridge_predictions_df).select(
        "row_index",
        "booking_id",
        "actual",
        "ridge_predicted",
        col("predicted").alias("boosted_predicted"),
    )


def evaluate_added_feature(
    history: PricingHistory, feature: str, add_feature: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compare test errors of the 'current' and 'with_<feature>' models; `add_feature` adds the feature column."""
    weighted_df = history.with_features(
        aggregate_weighted_inputs(add_feature(history.train_rows()), feature)
    )
    (moments,) = compute_weighted_group_moments(
        weighted_df, lit("all"), [*FEATURES, feature, LABEL], "weight"
    ).values()
    models = {
        "current": RidgeModel.fit(moments, FEATURES, LABEL, RIDGE_PENALTY),
        f"with_{feature}": RidgeModel.fit(
            moments, [*FEATURES, feature], LABEL, RIDGE_PENALTY
        ),
    }

    test_df = history.with_features(add_feature(history.test_rows()))
    predictions_df = test_df.select(
        LABEL, *(model.prediction().alias(name) for name, model in models.items())
    )
    metrics_df = (
        predictions_df.unpivot(LABEL, list(models), "model", "predicted")
        .groupBy("model")
        .agg(
            lit(history.train_size).cast("long").alias("train_rows"),
            count("*").alias("test_rows"),
            mae(LABEL, "predicted").alias("mae"),
            rmse(LABEL, "predicted").alias("rmse"),
            r2(LABEL, "predicted").alias("r2"),
        )
    )
    is_current = col("model") == "current"
    return metrics_df.withColumns(
        {
            f"{metric}_improvement_pct": improvement_pct(
                report_window_agg(F.max(when(is_current, col(metric)))), col(metric)
            )
            for metric in ("mae", "rmse")
        }
    )
