"""Pricing queries: each reads the tables in `data_dir` and returns its result.

Outputs are written to the application's work directory. Scoring queries load the model from there,
training it on first use for a given set of bookings.
"""

from pyspark.sql import DataFrame, SparkSession

from leashline.operators.ordering import number_rows
from leashline.operators.splits import split_by_row
from leashline.pricing import evaluation, experiments, features, scoring, tariff
from leashline.pricing.features import PRIOR, TIME_ORDER, PricingHistory
from leashline.pricing.model import SurgeModel
from leashline.pricing.training import stored_surge_model, train_surge_model
from leashline.sources.artifacts import default_model_folder
from leashline.sources.tables import Tables, read_table
from leashline.sources.workspace import new_temp_path


def rule_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each booking request with the fixed rule, without a model."""
    tables = Tables(spark, data_dir)
    return tariff.rule_price(tables["booking_requests"], tables["service_catalog"])


def surge_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean surge per hour of the week, write it as CSV and read it back."""
    out_dir = new_temp_path(spark, "surge-prior")
    PRIOR.save(
        PRIOR.compute(
            features.filter_labelled_bookings(read_table(spark, data_dir, "bookings"))
        ),
        out_dir,
    )
    return PRIOR.read(spark, out_dir)


def point_in_time_surge_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each booking's surge prior from earlier dates only, avoiding look-ahead bias."""
    return features.point_in_time_prior(read_table(spark, data_dir, "bookings"))


def zip_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed booking with the count of completed bookings for its zip, date and hour."""
    demand_df = features.with_zip_hour_demand(read_table(spark, data_dir, "bookings"))
    return demand_df.select(
        "booking_id", "slot_date", "hour_of_day", "zip", "zip_hour_demand"
    )


def pricing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table used to train and test the surge model."""
    return features.build_pricing_features(read_table(spark, data_dir, "bookings"))


def pricing_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled bookings chronologically into training and test sets."""
    labelled_df = features.filter_labelled_bookings(
        read_table(spark, data_dir, "bookings")
    ).select("booking_id", "scheduled_at")
    return split_by_row(number_rows(labelled_df, TIME_ORDER))


def standardized_pricing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the pricing features using training set statistics."""
    history = _load_history(spark, data_dir, exact_positions=True)
    return evaluation.standardized_features(history, SurgeModel.fit(history))


def pricing_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and publish the surge model, and return its error metrics."""
    tables = Tables(spark, data_dir)
    with default_model_folder(tables, "surge") as model_dir:
        return train_surge_model(tables["bookings"], model_dir)


def pricing_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the surge model on five time-series folds."""
    return evaluation.cross_validate(_load_history(spark, data_dir))


def pricing_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search for the ridge penalty with the lowest cross-validated error."""
    return evaluation.search_penalties(_load_history(spark, data_dir))


def pricing_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual surge for each holdout booking, flagging a 200-row sample for inspection."""
    predictions_df = _predict_holdout(
        _load_history(spark, data_dir, exact_positions=True)
    )
    return evaluation.with_inspection_sample(
        predictions_df.select("row_index", "booking_id", "actual", "predicted")
    )


def revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout revenue at model, flat and actual prices."""
    return evaluation.revenue_impact(_predict_holdout(_load_history(spark, data_dir)))


def pricing_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surge model's standardized coefficient for each feature."""
    return evaluation.coefficients(_load_model(spark, data_dir))


def pricing_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining and return the errors for each month."""
    return experiments.monthly_backtest(read_table(spark, data_dir, "bookings"))


def boosted_pricing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ridge and boosted tree predictions for each holdout booking."""
    return experiments.compare_with_boosted_trees(
        _load_history(spark, data_dir, exact_positions=True)
    )


def validate_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate price requests and report the errors for invalid ones."""
    tables = Tables(spark, data_dir)
    return scoring.validate_price_requests(
        tables["price_requests"], tables["service_catalog"]
    )


def score_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surge, price, tier and explanation for each valid price request."""
    tables = Tables(spark, data_dir)
    out_dir = new_temp_path(spark, "price-scores")
    return scoring.score_price(
        _load_model(spark, data_dir),
        tables["price_requests"],
        tables["service_catalog"],
        out_dir,
    )


def price_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price schedule for a week in April, covering every service and operating hour."""
    return scoring.price_schedule(
        _load_model(spark, data_dir), read_table(spark, data_dir, "service_catalog")
    )


def tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of price tiers for each service in the weekly schedule."""
    return scoring.tier_mix(
        price_schedule(spark, data_dir), read_table(spark, data_dir, "service_catalog")
    )


def price_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price of a 30-minute walk for each Monday hour in the weekly schedule."""
    return scoring.price_curve(price_schedule(spark, data_dir))


def _load_history(
    spark: SparkSession, data_dir: str, exact_positions: bool = False
) -> PricingHistory:
    return PricingHistory.of(
        read_table(spark, data_dir, "bookings"), exact_positions=exact_positions
    )


def _predict_holdout(history: PricingHistory) -> DataFrame:
    return evaluation.holdout_predictions(history, SurgeModel.fit(history))


def _load_model(spark: SparkSession, data_dir: str) -> SurgeModel:
    return stored_surge_model(Tables(spark, data_dir))
