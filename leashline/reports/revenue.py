"""Revenue of completed bookings by month, service and zip. Refunds (negative prices) are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    lit,
    when,
)

from leashline.functions.calendar import month_start, year_month
from leashline.functions.numeric import percent, round_exact, total
from leashline.functions.text import coalesce_subtotal_label
from leashline.operators.joins import join_service_catalog
from leashline.operators.ordering import report_window_agg, report_row_number
from leashline.operators.selection import completed
from leashline.reports.tally import with_tally_measures


def monthly_revenue(bookings: DataFrame) -> DataFrame:
    """Return revenue and booking count for each calendar month that has completed bookings."""
    by_month = completed(with_tally_measures(bookings)).groupBy(
        month_start("scheduled_at").alias("month_start")
    )
    metrics = by_month.agg(
        total("price_total").alias("revenue"), F.sum("n_bookings").alias("bookings")
    )
    return metrics.select(
        year_month("month_start").alias("year_month"), "revenue", "bookings"
    )


def recent_monthly_revenue(bookings: DataFrame, months: int = 6) -> DataFrame:
    """Return revenue, rounded to cents, for the latest months that have bookings, flagging the most recent."""
    latest = monthly_revenue(bookings).orderBy(desc("year_month")).limit(months)
    return latest.select(
        "year_month",
        report_row_number("year_month").alias("position"),
        round_exact(col("revenue"), 2).alias("revenue"),
        (col("year_month") == report_window_agg(F.max("year_month"))).alias(
            "is_latest"
        ),
    )


def revenue_totals(bookings: DataFrame) -> DataFrame:
    """Return one row with total revenue and mean revenue over the months that have bookings."""
    return monthly_revenue(bookings).agg(
        total("revenue").alias("total_revenue"),
        avg("revenue").alias("avg_monthly_revenue"),
    )


def service_breakdown(bookings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return volume, share and revenue per service, ranked by volume. Services not in the catalog have a null label."""
    by_service = completed(with_tally_measures(bookings)).groupBy("service_type")
    metrics = by_service.agg(
        F.sum("n_bookings").alias("bookings"), total("price_total").alias("revenue")
    )
    return join_service_catalog(metrics, catalog, "service_label").select(
        "service_type",
        "service_label",
        "bookings",
        percent(col("bookings"), report_window_agg(F.sum("bookings"))).alias(
            "share_pct"
        ),
        "revenue",
        report_row_number(desc("bookings"), "service_type").alias("position"),
    )


def revenue_rollup(bookings: DataFrame) -> DataFrame:
    """Roll up revenue, exact distinct client counts and surge by month, zip and service, with subtotals.

    `level` is the number of grouping columns. `flat_revenue` is the revenue at base price for
    bookings with a non-null final price, so `revenue` minus `flat_revenue` is the lift from surge.
    """
    dimensions = ["month_start", "zip", "service_type"]
    completed_bookings = completed(bookings).withColumns(
        {
            "month_start": month_start("scheduled_at"),
            "zip": coalesce("zip", lit("unknown")),
        }
    )
    aggs = {
        "bookings": count("*"),
        "clients": count_distinct("client_id"),
        "revenue": total("final_price"),
        "flat_revenue": total(when(col("final_price").isNotNull(), col("base_price"))),
        "avg_surge": avg("surge_multiplier"),
    }
    rollup = completed_bookings.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("level"),
        *(expr.alias(name) for name, expr in aggs.items()),
    )
    return rollup.select(
        "level",
        coalesce_subtotal_label(year_month("month_start")).alias("year_month"),
        coalesce_subtotal_label(col("zip")).alias("zip"),
        coalesce_subtotal_label(col("service_type")).alias("service_type"),
        *aggs,
    )
