"""Retrain the surge model on corrected bookings and promote it only if it outperforms the serving model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from leashline.functions.numeric import holds
from leashline.operators.joins import combine_single_row_tables
from leashline.operators.metrics import mae
from leashline.plans.booking_feed import BookingStore
from leashline.pricing.features import LABEL, PricingHistory
from leashline.pricing.model import SurgeModel
from leashline.pricing.scoring import price_schedule
from leashline.session import run_concurrently
from leashline.sources import storage
from leashline.sources.formats import write_json, write_parquet
from leashline.sources.releases import ReleaseStore
from leashline.sources.tables import Tables
from leashline.sources.workspace import releasing_intermediates

_SLOT_KEYS = ["day_of_week", "hour_of_day", "service_type"]
_DECISION_COLUMNS = ("test_rows", "serving_mae", "candidate_mae", "promoted")
_DECISION_SCHEMA = "rival string, test_rows bigint, serving_mae double, candidate_mae double, promoted boolean"


def release_surge_model(tables: Tables, out_dir: str) -> DataFrame:
    """Train a candidate on bookings merged with the feed; return the serving, candidate and released prices.

    A version bundles a model, its prior and its price schedule, so all three switch together and any
    job can load its surge model from `out_dir`. If no model is serving yet, one trained on the
    uncorrected bookings is published first. Each input fingerprint is evaluated once: a rerun does
    not retrain or undo a rollback.
    """
    spark = tables.spark
    releases = ReleaseStore(tables.spark, out_dir)
    trials_dir = f"{out_dir}/_trials/{tables.fingerprint('bookings', 'booking_feed', 'service_catalog')}"
    if not storage.list_names(spark, trials_dir):
        storage.write_text(
            spark, f"{trials_dir}/{_train_and_evaluate_candidate(tables, releases)}"
        )

    candidate_version = storage.list_names(spark, trials_dir)[0]
    decision = spark.read.json(
        f"{releases.path(candidate_version)}/decision", schema=_DECISION_SCHEMA
    ).first()
    if decision.promoted and candidate_version not in releases.history():
        releases.switch(candidate_version)

    def read_prices(version: str, price_col: str) -> DataFrame:
        return read_price_schedule(spark, version).select(
            *_SLOT_KEYS, col("final_price").alias(price_col)
        )

    return (
        read_prices(releases.path(decision.rival), "serving_price")
        .join(
            read_prices(releases.path(candidate_version), "candidate_price"),
            _SLOT_KEYS,
            "full",
        )
        .join(read_prices(releases.current(), "released_price"), _SLOT_KEYS, "left")
        .withColumns({name: lit(decision[name]) for name in _DECISION_COLUMNS})
        .withColumn("test_rows", col("test_rows").cast("long"))
    )


def read_price_schedule(spark: SparkSession, version: str) -> DataFrame:
    return spark.read.parquet(f"{version}/schedule")


@releasing_intermediates()
def _train_and_evaluate_candidate(tables: Tables, releases: ReleaseStore) -> str:
    """Write a candidate version and its promotion decision without activating it; return the version name."""
    spark = tables.spark
    catalog_df = tables["service_catalog"]

    def write_version(model: SurgeModel, version: str) -> None:
        model.write(version)
        write_parquet(price_schedule(model, catalog_df), f"{version}/schedule")

    def ensure_serving_model() -> SurgeModel:
        if not releases.history():
            model = SurgeModel.fit(PricingHistory.of(tables["bookings"]))
        else:
            model = SurgeModel.read(spark, releases.current())
            if storage.exists(spark, f"{releases.current()}/schedule"):
                return model
        with releases.publishing() as version:
            write_version(model, version)
        return model

    def build_corrected_history() -> PricingHistory:
        booking_store = BookingStore(spark, f"{releases.folder}/corrected")
        booking_store.initialize(tables["bookings"])
        booking_store.merge(tables["booking_feed"])
        return PricingHistory.of(booking_store.read())

    serving_model, history = run_concurrently(
        spark, ensure_serving_model, build_corrected_history
    )
    candidate_model = SurgeModel.fit(history)
    version_name = releases.new_version()
    write_version(candidate_model, releases.path(version_name))

    mae_expr = mae(LABEL, "predicted")
    metrics_df = combine_single_row_tables(
        serving_model.predict(history.test_rows()).agg(
            count("*").alias("test_rows"), mae_expr.alias("serving_mae")
        ),
        candidate_model.predict(history.test_rows()).agg(
            mae_expr.alias("candidate_mae")
        ),
    )
    decision_cols = {
        "rival": lit(releases.history()[-1]),
        "promoted": holds(col("candidate_mae") < col("serving_mae")),
    }
    write_json(
        metrics_df.withColumns(decision_cols), f"{releases.path(version_name)}/decision"
    )
    return version_name
