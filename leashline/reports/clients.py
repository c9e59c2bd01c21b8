"""Active client counts and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lead,
    lit,
    months_between,
    sequence,
    when,
    xxhash64,
)

from leashline.functions.calendar import month_start, year_month
from leashline.functions.numeric import total
from leashline.functions.text import coalesce_subtotal_label
from leashline.operators.ordering import report_window_agg
from leashline.operators.selection import completed, deduplicate_by_key

# 2**14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14

# Grains of the cube over zip and month, ordered by grouping id.
_GRAINS = ["zip_month", "zip", "month", "total"]


def cohort_retention(bookings: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue per cohort, defined by the month of a client's first completed booking."""
    completed_bookings = deduplicate_by_key(
        completed(bookings),
        "booking_id",
        "client_id",
        "final_price",
        month_start("scheduled_at").alias("month_start"),
    )
    # Aggregate to one row per client and month, so window partitions stay small even for the busiest client.
    monthly_spend = completed_bookings.groupBy("client_id", "month_start").agg(
        total("final_price").alias("spent")
    )
    cohort_activity = (
        monthly_spend.withColumn(
            "cohort", F.min("month_start").over(Window.partitionBy("client_id"))
        )
        .groupBy("cohort", "month_start")
        .agg(count("*").alias("active"), F.sum("spent").alias("spent"))
    )
    # At most one row per cohort and month remains. Expand each to fill the inactive months that follow it.
    cohort_window = Window.partitionBy("cohort").orderBy("month_start")
    span_end = coalesce(
        add_months(lead("month_start").over(cohort_window), -1),
        report_window_agg(F.max("month_start")),
    )
    spans = cohort_activity.withColumns(
        {"cohort_size": first("active").over(cohort_window), "until": span_end}
    )
    exploded_months = explode(
        sequence("month_start", "until", expr("INTERVAL 1 MONTH"))
    )
    is_active_month = col("month") == col("month_start")
    active_clients = when(is_active_month, col("active")).otherwise(0)
    return spans.withColumn("month", exploded_months).select(
        year_month("cohort").alias("cohort_month"),
        months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_size",
        active_clients.alias("active_clients"),
        (active_clients / col("cohort_size")).alias("retention"),
        when(is_active_month, col("spent")).otherwise(0.0).alias("revenue"),
    )


def approx_active_clients(bookings: DataFrame) -> DataFrame:
    """Estimate the distinct clients per zip and month, per zip, per month and in total.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser grains.
    """
    bookings_with_zip = completed(bookings).where(col("zip").isNotNull())
    # Hash the ids first because the sketch ignores empty strings.
    sketches = bookings_with_zip.groupBy(
        "zip", month_start("scheduled_at").alias("month_start")
    ).agg(
        count("*").alias("bookings"),
        hll_sketch_agg(xxhash64("client_id"), _SKETCH_BITS).alias("sketch"),
    )
    # Force a merge, because an unmerged sketch uses an estimator that depends on row order.
    merged_sketch = hll_union(hll_union_agg("sketch"), hll_union_agg("sketch"))
    estimates = sketches.cube("zip", "month_start").agg(
        lit(_GRAINS)[grouping_id()].alias("grain"),
        F.sum("bookings").alias("bookings"),
        hll_sketch_estimate(merged_sketch).alias("active_clients"),
    )
    return estimates.select(
        "grain",
        coalesce_subtotal_label(col("zip")).alias("zip"),
        coalesce_subtotal_label(year_month("month_start")).alias("year_month"),
        "bookings",
        "active_clients",
    )
