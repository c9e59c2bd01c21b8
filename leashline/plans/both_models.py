"""Pipelines that involve both the demand model and the surge model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from leashline import rules
from leashline.demand import evaluation as demand_evaluation
from leashline.demand.features import DemandHistory, compute_priors_by_date
from leashline.demand.model import DemandModel
from leashline.operators.joins import union_by_name
from leashline.operators.ordering import index_rows_by_period
from leashline.operators.priors import WEEKLY_SLOT_KEYS
from leashline.operators.selection import deduplicate_by_key
from leashline.operators.splits import fold_baselines, fold_starts
from leashline.operators.validation import answer_valid
from leashline.pricing.experiments import evaluate_added_feature
from leashline.pricing.features import (
    LABEL,
    TIME_ORDER,
    PricingHistory,
    filter_labelled_bookings,
    point_in_time_prior,
)
from leashline.pricing.model import SurgeModel
from leashline.pricing.scoring import check_price_requests
from leashline.session import run_concurrently

# A quote assumes one other booking in the same zip and hour.
QUOTE_ZIP_DEMAND = 2


def build_quotes(
    demand_model: DemandModel,
    surge_model: SurgeModel,
    requests_df: DataFrame,
    catalog_df: DataFrame,
    out_dir: str,
    month: int = rules.DEFAULT_MONTH,
    year: int = rules.DEFAULT_YEAR,
) -> DataFrame:
    """Forecast demand and compute a price for each request's hour, weekday and service in the given month."""
    request_columns = ("hour_of_day", "day_of_week", "service_type")
    quote_columns = (
        "predicted_bookings",
        "demand_level",
        "surge_multiplier",
        "final_price",
        "pricing_tier",
    )
    fixed_features = {
        "month": lit(month),
        "year": lit(year),
        "zip_hour_demand": lit(QUOTE_ZIP_DEMAND),
    }

    def score_requests(valid_df: DataFrame) -> DataFrame:
        return surge_model.price(demand_model.forecast_many(valid_df)).select(
            "request_id", *request_columns, *quote_columns
        )

    validated_df = check_price_requests(
        deduplicate_by_key(requests_df, "request_id", *request_columns).withColumns(
            fixed_features
        ),
        catalog_df,
    )
    return answer_valid(validated_df, score_requests, out_dir)


def backtest_with_point_in_time_priors(
    demand_model: DemandModel, surge_model: SurgeModel, bookings_df: DataFrame
) -> DataFrame:
    """Score each completed booking with both models, using its base price and the priors known before its date."""
    with_prior_df = point_in_time_prior(
        bookings_df,
        "scheduled_at",
        "month",
        "service_type",
        "base_price",
        fallback=None,
    )
    scheduled_at = col("scheduled_at")
    extra_columns = {
        "slot_date": to_date(scheduled_at),
        "year": F.year(scheduled_at),
        "zip_hour_demand": lit(rules.DEFAULT_ZIP_DEMAND),
    }
    features_df = with_prior_df.withColumns(extra_columns).join(
        compute_priors_by_date(bookings_df), [*WEEKLY_SLOT_KEYS, "slot_date"], "left"
    )
    price_columns = (
        "hist_avg_surge",
        "surge_multiplier",
        "final_price",
        "pricing_tier",
    )
    demand_columns = ("hist_avg_bookings", "predicted_bookings", "demand_level")
    return surge_model.price(demand_model.forecast_many(features_df)).select(
        "booking_id", *price_columns, *demand_columns
    )


def time_series_folds(bookings_df: DataFrame) -> DataFrame:
    """Return the expanding-window folds for both models, with the baseline error of each fold."""

    def compute_pricing_folds() -> DataFrame:
        indexed = index_rows_by_period(
            filter_labelled_bookings(bookings_df).select(*TIME_ORDER, LABEL),
            TIME_ORDER,
            fold_starts,
        )
        return fold_baselines(indexed, col("scheduled_at"), LABEL).select(
            lit("pricing").alias("dataset"), "*"
        )

    def compute_demand_folds() -> DataFrame:
        folds_df = demand_evaluation.compute_fold_baselines(
            DemandHistory.of(bookings_df)
        )
        return folds_df.select(lit("demand").alias("dataset"), "*")

    return union_by_name(
        run_concurrently(
            bookings_df.sparkSession, compute_pricing_folds, compute_demand_folds
        )
    )


def evaluate_forecast_feature(
    history: PricingHistory, demand_model: DemandModel
) -> DataFrame:
    """Evaluate whether adding the demand forecast for a booking's hour as a feature improves the surge model."""

    def with_forecast(df: DataFrame) -> DataFrame:
        forecast_df = demand_model.forecast_many(
            df.withColumn("year", F.year("scheduled_at"))
        )
        return forecast_df.withColumnRenamed("predicted_bookings", "forecast")

    return evaluate_added_feature(history, "forecast", with_forecast)
