"""Regression metrics as aggregate expressions, so any number of models can be evaluated in one pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, stddev_pop, try_divide, var_pop, when

from leashline.functions.numeric import percent
from leashline.operators.ordering import report_window_agg


def mae(actual: str, predicted: str) -> Column:
    return avg(F.abs(col(actual) - col(predicted)))


def rmse(actual: str, predicted: str) -> Column:
    return sqrt(_mse(actual, predicted))


def r2(actual: str, predicted: str) -> Column:
    """Return the coefficient of determination, or null if `actual` has zero variance."""
    has_variance = F.min(actual) < F.max(actual)
    return when(has_variance, 1 - try_divide(_mse(actual, predicted), var_pop(actual)))


def improvement_pct(before: Column, after: Column) -> Column:
    return percent(before - after, before)


def holdout_error_aggs() -> list[Column]:
    """Return aggregates for baseline error, model error and the model's improvement over the baseline.

    The input must have `actual`, `baseline` and `predicted` columns.
    """
    baseline_mae = mae("actual", "baseline")
    model_mae = mae("actual", "predicted")
    baseline_rmse = rmse("actual", "baseline")
    model_rmse = rmse("actual", "predicted")
    return [
        baseline_mae.alias("baseline_mae"),
        baseline_rmse.alias("baseline_rmse"),
        model_mae.alias("mae"),
        model_rmse.alias("rmse"),
        r2("actual", "predicted").alias("r2"),
        improvement_pct(baseline_mae, model_mae).alias("mae_improvement_pct"),
        improvement_pct(baseline_rmse, model_rmse).alias("rmse_improvement_pct"),
    ]


def cv_summary_aggs() -> list[Column]:
    """Return aggregates for the mean and population standard deviation of the per-fold `mae`."""
    return [avg("mae").alias("cv_mae"), stddev_pop("mae").alias("cv_std")]


def with_cv_summary(folds_df: DataFrame) -> DataFrame:
    """Add the `cv_summary_aggs` metrics to every fold's row."""
    return folds_df.withColumns(
        {
            "cv_mae": report_window_agg(avg("mae")),
            "cv_std": report_window_agg(stddev_pop("mae")),
        }
    )


def _mse(actual: str, predicted: str) -> Column:
    error = col(actual) - col(predicted)
    return avg(error * error)
