"""Chronological train/test splits and cross-validation folds. Test rows always come after training rows."""

import datetime
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, when

from leashline.functions.numeric import bucket_index
from leashline.operators.grids import DateSpan
from leashline.operators.metrics import mae, rmse
from leashline.operators.ordering import IndexedTable

TRAIN = "train"
TEST = "test"
TRAIN_FRACTION = 0.8
NUM_FOLDS = 5


def in_split(split: str) -> Column:
    return col("split") == split


def train_size(size: int, fraction: float = TRAIN_FRACTION) -> int:
    if not 0 < fraction < 1:
        raise ValueError(
            f"the training fraction must lie between 0 and 1, got {fraction}"
        )
    return math.floor(size * fraction)


def split_by_row(
    indexed_table: IndexedTable, fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add `split`, assigning the first `fraction` of rows to the training set and the rest to the test set."""
    return _with_split(
        indexed_table.rows, col("row_index") < train_size(indexed_table.size, fraction)
    )


def first_test_date(span: DateSpan, fraction: float = TRAIN_FRACTION) -> datetime.date:
    return span.date(train_size(span.days, fraction))


def split_by_date(
    df: DataFrame, span: DateSpan, fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add `split`, assigning rows whose `slot_date` is in the first `fraction` of the span to the training set."""
    return _with_split(df, col("slot_date") < first_test_date(span, fraction))


def fold_starts(size: int, folds: int = NUM_FOLDS) -> list[int]:
    """Return the first test row index of each expanding-window fold. A fold trains on all earlier rows.

    Test sets are equal in size, and the last one ends at the final row. The list is empty if there are too few rows.
    """
    test_size = size // (folds + 1)
    return (
        [size - (folds - fold) * test_size for fold in range(folds)]
        if test_size
        else []
    )


def split_and_fold_starts(size: int) -> list[int]:
    """Return the row indexes at which the holdout set and each fold's test set start, for a table of `size` rows."""
    return [train_size(size), *fold_starts(size)]


def with_fold(indexed_table: IndexedTable, folds: int = NUM_FOLDS) -> DataFrame:
    """Add `fold`, the fold whose test set contains the row, or -1 for the earliest, training-only rows."""
    return indexed_table.rows.withColumn(
        "fold",
        bucket_index(col("row_index"), fold_starts(indexed_table.size, folds)) - 1,
    )


def fold_baselines(
    indexed_table: IndexedTable, time_col: Column, label: str, folds: int = NUM_FOLDS
) -> DataFrame:
    """Compute each fold's row counts, test time range and baseline error from predicting the training mean."""
    df = with_fold(indexed_table, folds)
    fold_totals_df = df.groupBy("fold").agg(
        count("*").alias("size"), F.sum(label).alias("label_sum")
    )
    train_window = Window.orderBy("fold").rowsBetween(Window.unboundedPreceding, -1)
    train_stats_df = fold_totals_df.select(
        "fold",
        F.sum("size").over(train_window).alias("train_rows"),
        (
            F.sum("label_sum").over(train_window) / F.sum("size").over(train_window)
        ).alias("train_mean"),
    )
    # Safe to broadcast: there is one row per fold regardless of table size.
    test_df = df.where(col("fold") >= 0).join(broadcast(train_stats_df), "fold")
    return test_df.groupBy("fold", "train_rows").agg(
        count("*").alias("test_rows"),
        F.min(time_col).alias("test_from"),
        F.max(time_col).alias("test_to"),
        F.max("train_mean").alias("train_mean"),
        mae(label, "train_mean").alias("baseline_mae"),
        rmse(label, "train_mean").alias("baseline_rmse"),
    )


def _with_split(df: DataFrame, is_train: Column) -> DataFrame:
    return df.withColumn("split", when(is_train, TRAIN).otherwise(TEST))
