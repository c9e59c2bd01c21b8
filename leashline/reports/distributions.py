"""Distributions of statuses, ratings, prices and surge, and correlations with surge."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from leashline.functions.calendar import month_start, year_month
from leashline.functions.text import coalesce_subtotal_label
from leashline.operators import statistics
from leashline.operators.selection import completed
from leashline.reports.tally import with_tally_measures

_CALENDAR_COLUMNS = (
    "hour_of_day",
    "day_of_week",
    "month",
    "is_peak_hour",
    "is_weekend",
)
_PRICE_QUANTILES = statistics.QUARTILES | {"p99": 0.99}


def category_counts(bookings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count each booking status, service, star rating and sentiment label, using the values as stored."""
    booking_counts = statistics.value_counts(
        with_tally_measures(bookings), ["status", "service_type"], weight="n_bookings"
    )
    review_counts = statistics.value_counts(
        reviews, ["rating", "sentiment_label"], scales=["rating"]
    )
    return booking_counts.unionByName(review_counts)


def describe_price_and_surge(bookings: DataFrame) -> DataFrame:
    """Return exact summary statistics, including quartiles, for the price and surge of completed bookings."""
    return statistics.describe_columns(
        completed(bookings), ["final_price", "surge_multiplier"]
    )


def surge_histogram(bookings: DataFrame, bins: int = 30) -> DataFrame:
    """Return an equal-width histogram of surge for completed bookings."""
    histogram = statistics.histogram(completed(bookings), "surge_multiplier", bins)
    return histogram.withColumnsRenamed({"row_count": "bookings", "mean": "mean_surge"})


def correlation_matrix(bookings: DataFrame) -> DataFrame:
    """Return correlations among calendar columns, surge and price, as a sanity check before training."""
    return statistics.correlation_matrix(
        completed(bookings), [*_CALENDAR_COLUMNS, "surge_multiplier", "final_price"]
    )


def surge_correlations(bookings: DataFrame) -> DataFrame:
    """Rank the calendar columns and the base price by the strength of their correlation with surge."""
    return statistics.target_correlations(
        completed(bookings), [*_CALENDAR_COLUMNS, "base_price"], "surge_multiplier"
    )


def approx_price_quantiles(bookings: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate price quantiles per month and service, and per service over 'all' months.

    Each quantile is an observed price with a relative rank error of at most 1/`accuracy`. Only
    fixed-size sketches are shuffled, regardless of group size.
    """
    priced = completed(bookings).where(col("final_price").isNotNull())
    grouped = priced.withColumn(
        "month_start", month_start("scheduled_at")
    ).groupingSets(
        [["month_start", "service_type"], ["service_type"]],
        "month_start",
        "service_type",
    )
    quantiles = grouped.agg(
        count("*").alias("price_count"),
        percentile_approx(
            "final_price", list(_PRICE_QUANTILES.values()), accuracy
        ).alias("quantiles"),
    )
    return quantiles.select(
        coalesce_subtotal_label(year_month("month_start")).alias("year_month"),
        "service_type",
        "price_count",
        *(
            col("quantiles")[index].alias(name)
            for index, name in enumerate(_PRICE_QUANTILES)
        ),
    )
