"""Holdout evaluation, cross-validation and feature importances for the demand model."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lit

from leashline.demand.features import FEATURES, LABEL, DemandHistory
from leashline.demand.model import CV_MODEL_SETTINGS, DemandModel
from leashline.functions.calendar import at_hour
from leashline.operators import boosting, splits
from leashline.operators.joins import combine_single_row_tables
from leashline.operators.metrics import holdout_error_aggs, mae, with_cv_summary
from leashline.operators.ordering import report_row_number
from leashline.operators.splits import TEST, TRAIN, in_split
from leashline.session import run_concurrently
from leashline.sources.formats import create_local_table

MAJOR_IMPORTANCE_THRESHOLD = 0.15


def predict_holdout(history: DemandHistory, model: DemandModel) -> DataFrame:
    """Return the actual count, training-mean baseline and model prediction for each test slot."""
    training_mean = history.rows.where(in_split(TRAIN)).agg(avg(LABEL)).scalar()
    return model.predict(history.rows.where(in_split(TEST))).select(
        "slot_date",
        "hour_of_day",
        col(LABEL).alias("actual"),
        training_mean.alias("baseline"),
        "predicted",
    )


def compute_holdout_metrics(history: DemandHistory, model: DemandModel) -> DataFrame:
    """Return one row with the split sizes and error metrics for the model and the training-mean baseline."""
    return combine_single_row_tables(
        history.rows.agg(count_if(in_split(TRAIN)).alias("train_rows")),
        predict_holdout(history, model).agg(
            count("*").alias("test_rows"),
            lit(len(FEATURES)).alias("n_features"),
            *holdout_error_aggs()
        ),
    )


def compute_daily_backtest(predictions: DataFrame, days: int = 14) -> DataFrame:
    """Aggregate the output of `predict_holdout` into daily totals for the first `days` test dates."""
    daily_totals = predictions.groupBy("slot_date").agg(
        F.sum("actual").alias("actual"), F.sum("predicted").alias("predicted")
    )
    first_days = daily_totals.orderBy("slot_date").limit(days)
    return first_days.select(
        "slot_date",
        report_row_number("slot_date").alias("day_no"),
        "actual",
        "predicted",
    )


def compute_fold_baselines(history: DemandHistory) -> DataFrame:
    """Return the expanding-window folds with the error of the training-mean baseline for each."""
    return splits.fold_baselines(
        history.numbered(), at_hour(col("slot_date"), col("hour_of_day")), LABEL
    )


def cross_validate(
    history: DemandHistory, settings: boosting.BoostingSettings = CV_MODEL_SETTINGS
) -> DataFrame:
    """Fit and evaluate one model per expanding-window fold concurrently. Predictions are not clipped at 0."""
    spark = history.rows.sparkSession
    indexed_slots = history.numbered()
    slots_with_fold = splits.with_fold(indexed_slots)

    def evaluate_fold(fold: int) -> tuple[int, float]:
        model = boosting.fit_boosted_trees(
            slots_with_fold.where(col("fold") < fold), FEATURES, LABEL, settings
        )
        predictions = boosting.with_prediction(
            model, slots_with_fold.where(col("fold") == fold)
        )
        return fold, predictions.agg(mae(LABEL, "predicted")).first()[0]

    folds = range(len(splits.fold_starts(indexed_slots.size)))
    fold_maes = run_concurrently(
        spark, *(partial(evaluate_fold, fold) for fold in folds)
    )
    baselines = compute_fold_baselines(history).select(
        "fold", "train_rows", "test_rows", "baseline_mae"
    )
    return with_cv_summary(
        baselines.join(
            create_local_table(spark, fold_maes, "fold int, mae double"), "fold"
        )
    )


def rank_feature_importances(model: DemandModel) -> DataFrame:
    """Rank features by importance and flag those above `MAJOR_IMPORTANCE_THRESHOLD`."""
    importances = boosting.get_feature_importances(model.trees).items()
    return create_local_table(
        model.prior.sparkSession, importances, "feature string, importance double"
    ).withColumns(
        {
            "position": report_row_number(desc("importance"), "feature"),
            "is_major": col("importance") > MAJOR_IMPORTANCE_THRESHOLD,
        }
    )
