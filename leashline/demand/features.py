"""Feature engineering for the demand model, shared by training and scoring."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    explode,
    lit,
    month,
    weekday,
    when,
    year,
)

from leashline import rules
from leashline.demand.series import build_hourly_series
from leashline.functions.calendar import time_flags
from leashline.functions.encoding import CYCLIC_FEATURES, cyclic_columns
from leashline.operators.grids import DateSpan
from leashline.operators.ordering import IndexedTable
from leashline.operators.priors import WEEKLY_SLOT_KEYS, Prior
from leashline.operators.splits import TRAIN, in_split, split_by_date
from leashline.sources.workspace import materialize

LABEL = "booking_count"
PRIOR = Prior(LABEL, "hist_avg_bookings", rules.FALLBACK_DEMAND_PRIOR)

# Feature columns, in the order used to train and save the model.
FEATURES = (
    "hour_of_day",
    "day_of_week",
    "month",
    "year",
    "is_weekend",
    "is_peak_hour",
    "is_morning",
    "is_evening",
    *CYCLIC_FEATURES,
    PRIOR.column,
)


def with_date_parts(slots: DataFrame) -> DataFrame:
    date = col("slot_date")
    return slots.withColumns(
        {"day_of_week": weekday(date), "month": month(date), "year": year(date)}
    )


def with_features(
    slots: DataFrame, prior: DataFrame, fallback: float | None = None
) -> DataFrame:
    """Add time flags, cyclic encodings and the prior. Requires hour_of_day, day_of_week, month and year."""
    derived_cols = time_flags(col("hour_of_day"), col("day_of_week")) | cyclic_columns()
    return PRIOR.attach(slots.withColumns(derived_cols), prior, fallback)


def compute_priors_by_date(bookings: DataFrame) -> DataFrame:
    """Compute point-in-time priors per `slot_date`, weekday and operating hour from earlier dates only; null if none."""
    grid = build_hourly_series(bookings).slots.withColumn(
        "day_of_week", explode(lit(list(rules.DAYS)))
    )
    weekday_label = when(weekday("slot_date") == col("day_of_week"), col(LABEL))
    history_window = (
        Window.partitionBy(*WEEKLY_SLOT_KEYS)
        .orderBy("slot_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return materialize(
        grid.select(
            *WEEKLY_SLOT_KEYS,
            "slot_date",
            avg(weekday_label).over(history_window).alias(PRIOR.column)
        )
    )


@dataclass(frozen=True)
class DemandHistory:
    """Historical slots with their features, label and train/test split, plus the prior used to build them."""

    rows: DataFrame
    prior: DataFrame
    span: DateSpan

    @classmethod
    def of(
        cls, bookings: DataFrame, prior_from_training_only: bool = False
    ) -> "DemandHistory":
        """Build the history. By default the prior averages all dates, causing slight target leakage from the test set."""
        slots, span = build_hourly_series(bookings)
        slots = split_by_date(with_date_parts(slots), span)
        prior = PRIOR.compute(
            slots.where(in_split(TRAIN)) if prior_from_training_only else slots
        )
        return cls(
            with_features(slots, prior).select("slot_date", *FEATURES, LABEL, "split"),
            prior,
            span,
        )

    def numbered(self) -> IndexedTable:
        """Index the slots chronologically. The series is regular, so the index is computed without a sort."""
        hours = rules.OPERATING_HOURS
        day_index = datediff("slot_date", lit(self.span.first)).cast("long")
        row_index = day_index * len(hours) + col("hour_of_day") - hours.start
        return IndexedTable(
            self.rows.withColumn("row_index", row_index), self.span.days * len(hours)
        )
