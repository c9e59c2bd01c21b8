"""Feature engineering for the surge model, shared by training and scoring."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, to_date, try_divide

from leashline import rules
from leashline.functions.encoding import (
    CYCLIC_FEATURES,
    cyclic_columns,
    one_hot_columns,
)
from leashline.operators.joins import with_group_size
from leashline.operators.ordering import IndexedTable, index_rows_by_period, number_rows
from leashline.operators.priors import WEEKLY_SLOT_KEYS, Prior
from leashline.operators.selection import completed, deduplicate_by_key
from leashline.operators.splits import split_and_fold_starts, train_size
from leashline.sources.workspace import materialize

LABEL = "surge_multiplier"
PRIOR = Prior(LABEL, "hist_avg_surge", rules.FALLBACK_SURGE_PRIOR)
TIME_ORDER = ("scheduled_at", "booking_id")

# One-hot encoded service types; drop_in is the reference level.
_SERVICE_LEVELS = ("overnight", "walk_30", "walk_60")
_CALENDAR_COLUMNS = (
    "hour_of_day",
    "day_of_week",
    "month",
    "is_peak_hour",
    "is_weekend",
)

# Input columns from which all features are derived.
INPUT_COLUMNS = (*_CALENDAR_COLUMNS, "zip_hour_demand", "base_price", "service_type")

# Model features, in the order used for training and persistence.
FEATURES = (
    *_CALENDAR_COLUMNS,
    *CYCLIC_FEATURES,
    "zip_hour_demand",
    PRIOR.column,
    "base_price",
    *(f"svc_{service}" for service in _SERVICE_LEVELS),
)


def with_zip_hour_demand(bookings: DataFrame) -> DataFrame:
    """Return completed bookings with `slot_date` and their count per zip, date and hour (1 if zip is null)."""
    completed_df = completed(bookings).withColumn("slot_date", to_date("scheduled_at"))
    return with_group_size(
        completed_df, ["slot_date", "hour_of_day", "zip"], "zip_hour_demand"
    )


def filter_labelled_bookings(bookings: DataFrame) -> DataFrame:
    """Return completed bookings with a non-null surge label."""
    return completed(bookings).where(col(LABEL).isNotNull())


def select_labelled_inputs(bookings: DataFrame) -> DataFrame:
    """Select the sort keys, input columns and label of the labelled bookings."""
    return filter_labelled_bookings(with_zip_hour_demand(bookings)).select(
        *TIME_ORDER, *INPUT_COLUMNS, LABEL
    )


def with_features(
    df: DataFrame, prior_df: DataFrame, fallback: float | None = None
) -> DataFrame:
    """Add the derived features and the prior to a DataFrame containing `INPUT_COLUMNS`."""
    derived_cols = cyclic_columns() | one_hot_columns(
        "service_type", _SERVICE_LEVELS, "svc_"
    )
    return PRIOR.attach(df.withColumns(derived_cols), prior_df, fallback)


def build_pricing_features(bookings: DataFrame) -> DataFrame:
    """Return one row of features and label per labelled booking."""
    features_df = with_features(
        select_labelled_inputs(bookings),
        PRIOR.compute(filter_labelled_bookings(bookings)),
    )
    return features_df.select("booking_id", *FEATURES, LABEL)


def aggregate_weighted_inputs(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Group by `keys` and the input columns, returning the mean label and the row count as `weight`.

    Under squared loss, training on these weighted rows is equivalent to training on the original
    rows, and the number of groups barely grows with booking volume.
    """
    return df.groupBy(*keys, *INPUT_COLUMNS).agg(
        count("*").alias("weight"), avg(LABEL).alias(LABEL)
    )


@dataclass(frozen=True)
class PricingHistory:
    """Materialized labelled bookings, indexed in time order, and their surge prior."""

    numbered: IndexedTable
    prior: DataFrame

    @classmethod
    def of(
        cls,
        bookings: DataFrame,
        prior_from_training_only: bool = False,
        exact_positions: bool = False,
    ) -> "PricingHistory":
        """Build the history. By default the prior averages all rows, causing slight leakage of test labels.

        `row_index` only identifies a row's split and fold unless `exact_positions` is set, which sorts all rows.
        """
        inputs_df = select_labelled_inputs(bookings)
        if exact_positions:
            indexed = number_rows(inputs_df, TIME_ORDER)
        else:
            indexed = index_rows_by_period(inputs_df, TIME_ORDER, split_and_fold_starts)
        prior_cutoff = (
            train_size(indexed.size) if prior_from_training_only else indexed.size
        )
        return cls(
            indexed, PRIOR.compute(indexed.rows.where(col("row_index") < prior_cutoff))
        )

    @property
    def train_size(self) -> int:
        return train_size(self.numbered.size)

    def train_rows(self) -> DataFrame:
        return self.numbered.rows.where(col("row_index") < self.train_size)

    def test_rows(self) -> DataFrame:
        return self.numbered.rows.where(col("row_index") >= self.train_size)

    def with_features(self, df: DataFrame) -> DataFrame:
        return with_features(df, self.prior)


def point_in_time_prior(
    bookings: DataFrame, *columns: str, fallback: float | None = PRIOR.fallback
) -> DataFrame:
    """Return deduplicated completed bookings with extra `columns` and the hour-of-week prior from earlier dates only."""
    slot_date = to_date("scheduled_at").alias("slot_date")
    completed_df = materialize(
        deduplicate_by_key(
            completed(bookings),
            "booking_id",
            *WEEKLY_SLOT_KEYS,
            slot_date,
            LABEL,
            *columns,
        )
    )
    daily_df = completed_df.groupBy(*WEEKLY_SLOT_KEYS, "slot_date").agg(
        count(LABEL).alias("known"), F.sum(LABEL).alias("surge")
    )
    history_window = (
        Window.partitionBy(*WEEKLY_SLOT_KEYS)
        .orderBy("slot_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    label_count = F.sum("known").over(history_window)
    label_sum = F.sum("surge").over(history_window)
    priors_df = daily_df.select(
        *WEEKLY_SLOT_KEYS,
        "slot_date",
        coalesce(label_count, lit(0)).alias("history_rows"),
        coalesce(try_divide(label_sum, label_count), lit(fallback)).alias(PRIOR.column),
    )
    joined_df = completed_df.join(
        materialize(priors_df), [*WEEKLY_SLOT_KEYS, "slot_date"]
    )
    return joined_df.select(
        "booking_id", *WEEKLY_SLOT_KEYS, "history_rows", PRIOR.column, *columns
    )
