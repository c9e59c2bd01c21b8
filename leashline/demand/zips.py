"""Demand by zip code, the grain used for walker planning. Malformed zip codes are excluded.

Bookings are pre-aggregated by zip and date, so even for a skewed zip a window partition has at most one
row per calendar day. The dense series are generated within the existing partitions and are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    lag,
    lit,
    map_from_entries,
    row_number,
    struct,
    to_date,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from leashline import rules
from leashline.demand.features import with_date_parts
from leashline.demand.series import slot_counts
from leashline.functions.numeric import total
from leashline.functions.text import is_valid_zip
from leashline.operators.grids import (
    DateSpan,
    slot_grid,
    explode_operating_hours,
    fill_missing_dates,
    join_counts_to_grid,
)
from leashline.operators.ordering import report_window_agg
from leashline.operators.selection import completed
from leashline.operators.splits import first_test_date, train_size
from leashline.sources.workspace import materialize

# Half-life of the exponential decay weights used to estimate a zip's current demand level.
LEVEL_HALF_LIFE_DAYS = 120


def compute_rolling_demand(bookings: DataFrame) -> DataFrame:
    """Compute booking counts for every zip and date, with a 7-day lag and 7- and 28-day rolling averages."""
    grouped = completed(_filter_valid_zips(bookings)).groupBy(
        "zip", to_date("scheduled_at").alias("slot_date")
    )
    counts = materialize(grouped.agg(count("*").alias("bookings")))
    zip_window = Window.partitionBy("zip").orderBy("slot_date")
    daily_counts = (
        fill_missing_dates(counts, "zip", DateSpan.of(counts))
        .fillna(0, ["bookings"])
        .withColumns(
            {
                "day_no": row_number().over(zip_window),
                "so_far": F.sum("bookings").over(zip_window),
            }
        )
    )

    def rolling_mean(days: int) -> Column:
        rolling_sum = col("so_far") - lag("so_far", days, 0).over(zip_window)
        return when(col("day_no") >= days, rolling_sum / days).alias(f"avg_{days}d")

    week_ago = lag("bookings", 7).over(zip_window).alias("week_ago")
    return daily_counts.select(
        "zip", "slot_date", "bookings", week_ago, rolling_mean(7), rolling_mean(28)
    )


def forecast_zip_demand(bookings: DataFrame) -> DataFrame:
    """Forecast demand per zip and operating hour for the last 20% of dates, using only the earlier dates.

    Most zips are too sparse to estimate their own seasonality, so all share a market-wide seasonal
    index (hour-of-week factor times month factor). Each zip scales the index by its demand level: its
    recency-weighted bookings divided by the recency-weighted sum of the index.
    """
    counts = materialize(slot_counts(_filter_valid_zips(bookings), ["zip"]))
    span = DateSpan.of(counts)
    test_start = first_test_date(span)
    num_train_slots = train_size(span.days) * len(rules.OPERATING_HOURS)
    is_train = (col("slot_date") < test_start) & col("hour_of_day").isin(
        *rules.OPERATING_HOURS
    )
    recency_weight = F.pow(
        0.5, datediff(lit(test_start), "slot_date") / LEVEL_HALF_LIFE_DAYS
    )

    seasonal_index = _compute_seasonal_index(counts, span, is_train)
    (weighted_index_sum,) = (
        seasonal_index.where(is_train).agg(total(col("shape") * recency_weight)).first()
    )

    daily_counts = counts.groupBy("zip", "slot_date").agg(
        F.sum(when(is_train, col("booking_count"))).alias("seen"),
        map_from_entries(collect_list(struct("hour_of_day", "booking_count"))).alias(
            "by_hour"
        ),
    )

    def normalized_zip_total(value: Column, divisor: float) -> Column:
        return zeroifnull(
            try_divide(F.sum(value).over(Window.partitionBy("zip")), lit(divisor))
        )

    dense_daily = fill_missing_dates(daily_counts, "zip", span).withColumns(
        {
            "baseline": normalized_zip_total(col("seen"), num_train_slots),
            "level": normalized_zip_total(
                col("seen") * recency_weight, weighted_index_sum
            ),
        }
    )
    test_slots = explode_operating_hours(
        dense_daily.where(col("slot_date") >= test_start)
    )
    return test_slots.join(seasonal_index, ["slot_date", "hour_of_day"]).select(
        "zip",
        "slot_date",
        "hour_of_day",
        zeroifnull(try_element_at("by_hour", "hour_of_day")).alias("actual"),
        "baseline",
        (col("level") * col("shape")).alias("predicted"),
    )


def _compute_seasonal_index(
    counts: DataFrame, span: DateSpan, is_train: Column
) -> DataFrame:
    """Estimate each slot's demand relative to the average slot, using training slots only."""
    market_counts = counts.groupBy("slot_date", "hour_of_day").agg(
        F.sum("booking_count").alias("booking_count")
    )
    slots = with_date_parts(
        join_counts_to_grid(
            slot_grid(counts.sparkSession, span), market_counts, "booking_count"
        )
    )
    training_mean = avg(when(is_train, col("booking_count")))

    def seasonal_factor(*columns: str) -> Column:
        return coalesce(
            try_divide(
                training_mean.over(Window.partitionBy(*columns)),
                report_window_agg(training_mean),
            ),
            lit(1.0),
        )

    seasonal_index = seasonal_factor("day_of_week", "hour_of_day") * seasonal_factor(
        "month"
    )
    return materialize(
        slots.select("slot_date", "hour_of_day", seasonal_index.alias("shape"))
    )


def _filter_valid_zips(bookings: DataFrame) -> DataFrame:
    return bookings.where(is_valid_zip(col("zip")))
