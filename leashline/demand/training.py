"""Training job that builds and publishes the demand model from raw bookings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from leashline.demand.evaluation import cross_validate, compute_holdout_metrics
from leashline.demand.features import DemandHistory
from leashline.demand.model import CV_MODEL_SETTINGS, MODEL_SETTINGS, DemandModel
from leashline.operators.boosting import BoostingSettings
from leashline.operators.joins import combine_single_row_tables
from leashline.operators.metrics import cv_summary_aggs
from leashline.session import run_concurrently
from leashline.sources.artifacts import default_model_folder
from leashline.sources.releases import ReleaseStore
from leashline.sources.tables import Tables
from leashline.sources.workspace import keep, materialize, releasing_intermediates


@releasing_intermediates()
def train_demand_model(
    bookings: DataFrame,
    folder: str,
    settings: BoostingSettings = MODEL_SETTINGS,
    fold_settings: BoostingSettings = CV_MODEL_SETTINGS,
    prior_from_training_only: bool = False,
) -> DataFrame:
    """Fit, evaluate and cross-validate the model, publish it to `folder`, and return its metrics."""
    history = DemandHistory.of(bookings, prior_from_training_only)
    model, cv_results = run_concurrently(
        bookings.sparkSession,
        lambda: DemandModel.fit(history, settings),
        lambda: cross_validate(history, fold_settings),
    )
    metrics = materialize(
        combine_single_row_tables(
            compute_holdout_metrics(history, model), cv_results.agg(*cv_summary_aggs())
        )
    )
    model.save(
        folder,
        metrics.withColumn("prior_from_training_only", lit(prior_from_training_only)),
    )
    return keep(metrics)


@releasing_intermediates()
def stored_demand_model(tables: Tables) -> DemandModel:
    """Load this application's model for these bookings, training and publishing it on first use."""
    with default_model_folder(tables, "demand") as model_dir:
        if not ReleaseStore(tables.spark, model_dir).history():
            DemandModel.fit(DemandHistory.of(tables["bookings"])).save(model_dir)
        return DemandModel.load(tables.spark, model_dir)
