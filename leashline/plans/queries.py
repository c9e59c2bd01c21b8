"""End-to-end jobs exposed as queries: each runs on the tables in `data_dir` and returns its output.

Outputs are written to a new directory under the application's work directory. To keep them, run the
job directly or from the CLI with an output directory.
"""

from pyspark.sql import DataFrame, SparkSession

from leashline.demand.model import DemandModel
from leashline.demand.training import stored_demand_model
from leashline.operators.statistics import profile_tables
from leashline.plans import both_models, cleaning, exports
from leashline.plans.booking_feed import BookingStore, ingest_feed
from leashline.plans.booking_history import BookingHistory
from leashline.plans.dashboard import refresh_dashboard
from leashline.plans.drift import compute_request_drift
from leashline.plans.exploration import explore
from leashline.plans.intake import take_in_requests
from leashline.plans.model_release import release_surge_model
from leashline.plans.refresh import full_refresh
from leashline.plans.walker_totals import update_walker_totals
from leashline.pricing.features import PricingHistory
from leashline.pricing.model import SurgeModel
from leashline.pricing.training import stored_surge_model
from leashline.session import run_concurrently
from leashline.sources.deliveries import split_into_deliveries
from leashline.sources.tables import Tables, read_table
from leashline.sources.workspace import new_temp_path


def dataset_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dataset as CSV, read it back and profile every column to show the round trip is lossless."""
    return profile_tables(
        exports.export_dataset(Tables(spark, data_dir), new_temp_path(spark, "dataset"))
    )


def export_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export completed bookings as CSV for external modelling."""
    return exports.export_features(
        read_table(spark, data_dir, "bookings"), new_temp_path(spark, "export")
    )


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all descriptive reports and return a one-row summary."""
    return explore(Tables(spark, data_dir), new_temp_path(spark, "exploration"))


def ingest_booking_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw feed lines into typed bookings, with a rejection reason for each malformed line."""
    return ingest_feed(
        read_table(spark, data_dir, "booking_feed"), new_temp_path(spark, "ingest")
    )


def merge_booking_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the booking store and merge the feed into it in two batches."""
    return _read_booking_store(
        BookingStore(spark, new_temp_path(spark, "booking-store")),
        Tables(spark, data_dir),
    )


def booking_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each booking with its validity period and changed columns."""
    versions_df = _read_booking_store(
        BookingHistory(spark, new_temp_path(spark, "booking-history")),
        Tables(spark, data_dir),
    )
    version_cols = ("version_no", "line_id", "valid_from", "valid_to")
    return versions_df.select(
        "booking_id", *version_cols, "status", "final_price", "changed_columns"
    )


def publish_clean_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dataset without duplicates, broken references or repairable errors; return the change log."""
    return cleaning.publish_clean_dataset(
        Tables(spark, data_dir), new_temp_path(spark, "clean")
    )


def booking_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create bookings for valid requests and report a rejection reason for each of the rest."""
    return take_in_requests(Tables(spark, data_dir), new_temp_path(spark, "intake"))


def walker_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stale walk counts in a stored copy of the walkers table."""
    return update_walker_totals(
        Tables(spark, data_dir), new_temp_path(spark, "walker-totals")
    )


def quote_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand forecast and price for each valid price request."""
    tables = Tables(spark, data_dir)
    out_dir = new_temp_path(spark, "quotes")
    return both_models.build_quotes(
        *_load_models(tables),
        tables["price_requests"],
        tables["service_catalog"],
        out_dir
    )


def replay_with_own_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the price and forecast for each completed booking, using priors from earlier dates only."""
    tables = Tables(spark, data_dir)
    return both_models.backtest_with_point_in_time_priors(
        *_load_models(tables), tables["bookings"]
    )


def request_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each request field from its model's training data."""
    return compute_request_drift(Tables(spark, data_dir))


def pricing_model_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the surge model on corrected bookings, promote it if it is better, and compare price schedules."""
    return release_surge_model(
        Tables(spark, data_dir), new_temp_path(spark, "surge-releases")
    )


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's time-series cross-validation folds with their baselines."""
    return both_models.time_series_folds(read_table(spark, data_dir, "bookings"))


def forecast_fed_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the surge model's test errors with and without the demand forecast as a feature."""
    tables = Tables(spark, data_dir)
    history, demand_model = run_concurrently(
        spark,
        lambda: PricingHistory.of(tables["bookings"]),
        lambda: stored_demand_model(tables),
    )
    return both_models.evaluate_forecast_feature(history, demand_model)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard feeds and return every metric the dashboard displays."""
    tables = Tables(spark, data_dir)
    return refresh_dashboard(
        tables, *_load_models(tables), new_temp_path(spark, "dashboard")
    )


def full_refresh_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full refresh up to and including pricing model training, then resume it in a second run."""
    tables = Tables(spark, data_dir)
    out_dir = new_temp_path(spark, "refresh")
    full_refresh(tables, out_dir, stop_after=2)
    return full_refresh(tables, out_dir)


def _read_booking_store(
    store: BookingStore | BookingHistory, tables: Tables
) -> DataFrame:
    spark = tables.spark
    feed_df = tables["booking_feed"]
    _, batch_paths = run_concurrently(
        spark,
        lambda: store.initialize(tables["bookings"]),
        lambda: split_into_deliveries(feed_df, 2),
    )
    for batch_path in batch_paths:
        store.merge(spark.read.schema(feed_df.schema).parquet(batch_path))
    return store.read()


def _load_models(tables: Tables) -> tuple[DemandModel, SurgeModel]:
    return tuple(
        run_concurrently(
            tables.spark,
            lambda: stored_demand_model(tables),
            lambda: stored_surge_model(tables),
        )
    )
