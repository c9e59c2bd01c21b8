"""Demand queries. Each reads its input tables from `data_dir` and returns a DataFrame.

Artifacts are written to the application's working directory. Queries that need the model load it
from there, training it on first use for each bookings dataset.
"""

from pyspark.sql import DataFrame, SparkSession

from leashline.demand import evaluation, scoring, series, zips
from leashline.demand.features import PRIOR, DemandHistory
from leashline.demand.model import DemandModel
from leashline.demand.training import stored_demand_model, train_demand_model
from leashline.sources.artifacts import default_model_folder
from leashline.sources.tables import Tables, read_table
from leashline.sources.workspace import new_temp_path


def demand_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed bookings per date and operating hour, including hours with no bookings."""
    return series.build_hourly_series(read_table(spark, data_dir, "bookings")).slots


def demand_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average demand per hour of the week, write it to CSV and read it back."""
    prior_dir = new_temp_path(spark, "demand-prior")
    PRIOR.save(_load_history(spark, data_dir).prior, prior_dir)
    return PRIOR.read(spark, prior_dir)


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table used to train and test the demand model."""
    return _load_history(spark, data_dir).rows


def zip_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily demand and rolling averages per zip code."""
    return zips.compute_rolling_demand(read_table(spark, data_dir, "bookings"))


def zip_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast and actual hourly demand per zip code."""
    return zips.forecast_zip_demand(read_table(spark, data_dir, "bookings"))


def validate_demand_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate demand requests and report the invalid fields of each."""
    return scoring.validate_demand_requests(
        read_table(spark, data_dir, "demand_requests")
    )


def demand_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and publish the demand model, and return its error metrics."""
    tables = Tables(spark, data_dir)
    with default_model_folder(tables, "demand") as model_dir:
        return train_demand_model(tables["bookings"], model_dir)


def demand_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the demand model on five expanding-window folds."""
    return evaluation.cross_validate(_load_history(spark, data_dir))


def demand_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual bookings for each hour in the holdout set."""
    return evaluation.predict_holdout(
        _load_history(spark, data_dir), _load_model(spark, data_dir)
    )


def demand_daily_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual daily bookings for the two weeks after the training period."""
    return evaluation.compute_daily_backtest(
        demand_holdout_predictions(spark, data_dir)
    )


def demand_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the demand model's features by importance."""
    return evaluation.rank_feature_importances(_load_model(spark, data_dir))


def score_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the booking count and demand level for each valid demand request."""
    requests = read_table(spark, data_dir, "demand_requests")
    return scoring.score_demand(
        _load_model(spark, data_dir), requests, new_temp_path(spark, "demand-scores")
    )


def forecast_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the demand heatmap for a week in April 2025."""
    return scoring.forecast_week(_load_model(spark, data_dir))


def forecast_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the weekly demand heatmap into intensity bands and add hourly averages."""
    return scoring.compute_forecast_intensity(forecast_week(spark, data_dir))


def _load_history(spark: SparkSession, data_dir: str) -> DemandHistory:
    return DemandHistory.of(read_table(spark, data_dir, "bookings"))


def _load_model(spark: SparkSession, data_dir: str) -> DemandModel:
    return stored_demand_model(Tables(spark, data_dir))
