"""Resumable full refresh: export features, train both models, and write the weekly schedule and forecast."""

from collections.abc import Callable, Mapping
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from leashline.demand import features as demand_features
from leashline.demand.model import CV_MODEL_SETTINGS, MODEL_SETTINGS, DemandModel
from leashline.demand.scoring import forecast_week
from leashline.demand.training import train_demand_model
from leashline.operators.boosting import BoostingSettings
from leashline.plans.exports import export_features
from leashline.pricing import features as pricing_features
from leashline.pricing.model import SurgeModel
from leashline.pricing.scoring import price_schedule
from leashline.pricing.training import train_surge_model
from leashline.sources import storage
from leashline.sources.formats import create_local_table, write_parquet
from leashline.sources.releases import ReleaseStore
from leashline.sources.tables import Tables

# A stage writes its outputs, overwriting any left by an interrupted attempt, and returns its main table.
Stage = Callable[[], DataFrame]


def full_refresh(
    tables: Tables,
    out_dir: str,
    stop_after: int | None = None,
    settings: BoostingSettings = MODEL_SETTINGS,
    fold_settings: BoostingSettings = CV_MODEL_SETTINGS,
) -> DataFrame:
    """Run the stages not yet marked complete in `out_dir`, up to and including stage number `stop_after`.

    Each output directory tracks a single refresh. Resuming raises `ValueError` if the input files have changed.
    """
    spark = tables.spark
    surge_dir = f"{out_dir}/surge_model"
    demand_dir = f"{out_dir}/demand_model"
    _require_same_input(
        spark, out_dir, tables.fingerprint("bookings", "service_catalog")
    )

    def train_pricing() -> DataFrame:
        train_surge_model(tables["bookings"], surge_dir)
        return pricing_features.PRIOR.read(
            spark, ReleaseStore(spark, surge_dir).current()
        )

    def write_schedule() -> DataFrame:
        schedule_df = price_schedule(
            SurgeModel.load(spark, surge_dir), tables["service_catalog"]
        )
        return write_parquet(schedule_df, f"{out_dir}/price_schedule")

    def train_demand() -> DataFrame:
        train_demand_model(tables["bookings"], demand_dir, settings, fold_settings)
        return demand_features.PRIOR.read(
            spark, ReleaseStore(spark, demand_dir).current()
        )

    def write_forecast() -> DataFrame:
        return write_parquet(
            forecast_week(DemandModel.load(spark, demand_dir)),
            f"{out_dir}/forecast_week",
        )

    stages = {
        "export_features": lambda: export_features(tables["bookings"], out_dir),
        "pricing_training_run": train_pricing,
        "price_schedule": write_schedule,
        "demand_training_run": train_demand,
        "forecast_week": write_forecast,
    }
    return run_pending_stages(spark, dict(islice(stages.items(), stop_after)), out_dir)


def run_pending_stages(
    spark: SparkSession, stages: Mapping[str, Stage], out_dir: str
) -> DataFrame:
    """Run pending stages in order; return each stage's output row count and the run that completed it.

    A stage is marked complete by an empty marker file, created after all its outputs are written. The
    run number and row count are encoded in the file name, so a record cannot be partially written.
    """
    run_no = len(storage.list_names(spark, f"{out_dir}/_runs")) + 1
    storage.write_text(spark, f"{out_dir}/_runs/{run_no}")
    records = []
    for stage_no, (name, stage) in enumerate(stages.items(), start=1):
        marker_dir = f"{out_dir}/_finished/{name}"
        if not storage.list_names(spark, marker_dir):
            storage.write_text(spark, f"{marker_dir}/{run_no}-{stage().count()}")
        finished_in_run, output_rows = storage.list_names(spark, marker_dir)[0].split(
            "-"
        )
        records.append((stage_no, name, int(finished_in_run), int(output_rows)))
    return create_local_table(
        spark,
        records,
        "stage_no int, stage string, finished_in_run int, output_rows bigint",
    )


def _require_same_input(spark: SparkSession, out_dir: str, fingerprint: str) -> None:
    stored_fingerprints = storage.list_names(spark, f"{out_dir}/_input")
    if not stored_fingerprints:
        storage.write_text(spark, f"{out_dir}/_input/{fingerprint}")
    elif stored_fingerprints != [fingerprint]:
        raise ValueError(
            f"the refresh in {out_dir} was begun on other input files; use a new output folder"
        )
