"""Training job that builds and publishes a surge model from raw bookings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from leashline.operators.joins import combine_single_row_tables
from leashline.operators.metrics import cv_summary_aggs
from leashline.operators.ridge import RidgeModel
from leashline.operators.splits import split_and_fold_starts
from leashline.pricing.evaluation import compute_fold_errors, holdout_metrics
from leashline.pricing.features import FEATURES, LABEL, PricingHistory
from leashline.pricing.model import (
    RIDGE_PENALTY,
    SurgeModel,
    compute_cumulative_moments,
)
from leashline.sources.artifacts import default_model_folder
from leashline.sources.releases import ReleaseStore
from leashline.sources.tables import Tables
from leashline.sources.workspace import keep, materialize, releasing_intermediates


@releasing_intermediates()
def train_surge_model(
    bookings: DataFrame,
    folder: str,
    alpha: float = RIDGE_PENALTY,
    prior_from_training_only: bool = False,
) -> DataFrame:
    """Fit, evaluate and cross-validate the model, publish it to `folder`, and return its metrics."""
    history = PricingHistory.of(bookings, prior_from_training_only)
    moments = compute_cumulative_moments(
        history, split_and_fold_starts(history.numbered.size)
    )
    model = SurgeModel(
        RidgeModel.fit(moments[history.train_size], FEATURES, LABEL, alpha),
        history.prior,
    )

    cv_metrics = compute_fold_errors(history, moments, [alpha]).agg(*cv_summary_aggs())
    all_metrics = combine_single_row_tables(holdout_metrics(history, model), cv_metrics)
    metrics = materialize(
        all_metrics.select(
            *all_metrics.drop("revenue_lift_pct").columns, "revenue_lift_pct"
        )
    )
    model.save(
        folder,
        metrics.withColumn("prior_from_training_only", lit(prior_from_training_only)),
    )
    return keep(metrics)


@releasing_intermediates()
def stored_surge_model(tables: Tables) -> SurgeModel:
    """Load this application's model for these bookings, training and publishing it on first use."""
    with default_model_folder(tables, "surge") as folder:
        if not ReleaseStore(tables.spark, folder).history():
            SurgeModel.fit(PricingHistory.of(tables["bookings"])).save(folder)
        return SurgeModel.load(tables.spark, folder)
