"""Summary metrics and listings of bookings. Duplicate rows are included in all of them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    to_date,
    try_divide,
    when,
)

from leashline import rules
from leashline.functions.numeric import first_match, percent, round_exact, total
from leashline.operators.joins import key_range_filter, combine_single_row_tables
from leashline.operators.ordering import report_row_number
from leashline.operators.selection import completed, filter_status, has_status
from leashline.reports.tally import with_tally_measures

DEFAULT_LISTING_LIMIT = 50
MAX_LISTING_LIMIT = 500

# Output column name for each table's row count.
_ROW_COUNT_COLUMNS = {
    "bookings": "booking_rows",
    "gps_traces": "ping_rows",
    "reviews": "review_rows",
    "pet_owners": "owner_rows",
    "walkers": "walker_rows",
    "pets": "pet_rows",
}

# Decimal places for each summary metric.
_SUMMARY_DECIMALS = {
    "completion_rate_pct": 1,
    "total_revenue": 2,
    "avg_surge": 4,
    "peak_hour_pct": 1,
    "peak_avg_price": 2,
    "offpeak_avg_price": 2,
    "revenue_lift_vs_flat_pct": 1,
}


def booking_summary(bookings: DataFrame) -> DataFrame:
    """Compute a one-row summary of volume, completion, revenue, surge and peak prices in a single scan.

    Revenue, prices and surge cover completed bookings only. Lift is their mean surge minus 1, as a percentage.
    """
    is_completed = has_status(rules.COMPLETED)
    price, surge, peak_flag = (
        when(is_completed, col(name))
        for name in ("final_price", "surge_multiplier", "is_peak_hour")
    )
    metrics = with_tally_measures(bookings).agg(
        F.count("*").alias("total_bookings"),
        count_if(is_completed).alias("completed_bookings"),
        percent(count_if(is_completed), F.count("*")).alias("completion_rate_pct"),
        total(price).alias("total_revenue"),
        avg(surge).alias("avg_surge"),
        (avg(peak_flag) * 100).alias("peak_hour_pct"),
        *_peak_price_aggs(),
        ((avg(surge) - 1) * 100).alias("revenue_lift_vs_flat_pct"),
    )
    return metrics.withColumns(
        {
            name: round_exact(col(name), places)
            for name, places in _SUMMARY_DECIMALS.items()
        }
    )


def peak_comparison(bookings: DataFrame) -> DataFrame:
    """Return the peak-hour share of completed bookings and the mean peak and off-peak prices."""
    count = col("n_bookings")
    return completed(with_tally_measures(bookings)).agg(
        total(count).alias("completed_bookings"),
        percent(F.sum(count * col("is_peak_hour")), F.sum(count)).alias("peak_pct"),
        *_peak_price_aggs(),
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with the row count of each given marketplace table."""
    return combine_single_row_tables(
        *(
            df.agg(F.count("*").alias(_ROW_COUNT_COLUMNS[name]))
            for name, df in tables.items()
        )
    )


def dataset_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile an input dataset. Unlike `booking_summary`, peak share and surge cover every status."""
    is_completed = has_status(rules.COMPLETED)
    is_peak_hour = col("is_peak_hour") != 0
    metrics = tables["bookings"].agg(
        to_date(F.min("scheduled_at")).alias("first_date"),
        to_date(F.max("scheduled_at")).alias("last_date"),
        count_if(is_completed).alias("completed_bookings"),
        percent(count_if(is_completed), F.count("*")).alias("completed_pct"),
        total(when(is_completed, col("final_price"))).alias("total_revenue"),
        count_if(is_peak_hour).alias("peak_bookings"),
        percent(count_if(is_peak_hour), F.count("*")).alias("peak_pct"),
        avg("surge_multiplier").alias("avg_surge"),
    )
    return combine_single_row_tables(table_counts(tables), metrics)


def recent_bookings(
    bookings: DataFrame, status: str | None = None, limit: int = DEFAULT_LISTING_LIMIT
) -> DataFrame:
    """Return the latest bookings, optionally filtered by status. Each task keeps only its top `limit` rows."""
    validate_limit(limit)
    latest = filter_status(bookings, status).orderBy(*newest_first()).limit(limit)
    return latest.select(report_row_number(*newest_first()).alias("position"), "*")


def recent_bookings_by_status(
    bookings: DataFrame, limit: int = DEFAULT_LISTING_LIMIT
) -> DataFrame:
    """Return the latest bookings overall ('all') and per status, without decoding full rows for the rest.

    Counts by status and date give a cutoff date for each listing, so only rows from that date on are ranked.
    Parquet filter pushdown does not apply to TIMESTAMP_NTZ columns, so the full rows are then fetched by id.
    """
    validate_limit(limit)
    status_window = Window.partitionBy("status_filter")
    daily_counts = _explode_status_filters(
        bookings.groupBy("status", to_date("scheduled_at").alias("date")).count()
    )
    newer_count = F.sum("count").over(
        status_window.orderBy(desc("date"), "status")
    ) - col("count")
    required_dates = daily_counts.withColumn("newer", newer_count).where(
        col("newer") < limit
    )
    cutoffs = required_dates.groupBy("status_filter").agg(F.min("date")).collect()

    within_cutoff = first_match(
        (
            (col("status_filter") == name, to_date("scheduled_at") >= date)
            for name, date in cutoffs
        ),
        False,
    )
    earliest_cutoff = lit(min((date for _, date in cutoffs), default=None)).cast(
        "timestamp_ntz"
    )
    candidates = bookings.where(col("scheduled_at") >= earliest_cutoff)
    position = (
        row_number().over(status_window.orderBy(*newest_first())).alias("position")
    )

    def top_n_per_status(df: DataFrame) -> DataFrame:
        ranked = (
            _explode_status_filters(df)
            .where(within_cutoff)
            .select("status_filter", position, *bookings.columns)
        )
        return ranked.where(col("position") <= limit)

    booking_ids = [
        row.booking_id
        for row in top_n_per_status(candidates).select("booking_id").collect()
    ]
    return top_n_per_status(
        candidates.where(key_range_filter("booking_id", booking_ids))
    )


def _explode_status_filters(df: DataFrame) -> DataFrame:
    status = col("status")
    status_filters = array(lit("all"), when(status.isin(*rules.STATUSES), status))
    return df.withColumn("status_filter", explode(status_filters)).dropna(
        subset="status_filter"
    )


def newest_first() -> list[Column]:
    return [desc("scheduled_at"), asc("booking_id")]


def validate_limit(limit: int) -> None:
    if not 0 <= limit <= MAX_LISTING_LIMIT:
        raise ValueError(f"limit must be from 0 to {MAX_LISTING_LIMIT}, got {limit}")


def _peak_price_aggs() -> list[Column]:
    def mean_price(peak_flag: int) -> Column:
        condition = has_status(rules.COMPLETED) & (col("is_peak_hour") == peak_flag)
        return try_divide(
            *(F.sum(when(condition, col(name))) for name in ("price_total", "n_prices"))
        )

    return [
        mean_price(1).alias("peak_avg_price"),
        mean_price(0).alias("offpeak_avg_price"),
    ]
