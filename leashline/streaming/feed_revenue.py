"""Monthly bookings and revenue from a feed in which any booking may be corrected at any time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    lit,
    log2,
    sort_array,
    struct,
    when,
)

from leashline import rules
from leashline.functions.calendar import year_month
from leashline.functions.numeric import total
from leashline.operators.joins import union_by_name
from leashline.operators.selection import has_status
from leashline.operators.versions import select_newer_versions
from leashline.session import run_concurrently
from leashline.sources import feed
from leashline.sources.keyed_table import KeyedTable
from leashline.sources.workspace import temporary_table
from leashline.streaming.runtime import StreamJob

# Every double is an integer multiple of a power of two. Each month's `ledger` sums those integers per
# exponent, so retracting a price exactly cancels adding it, regardless of its magnitude.
_COUNT_COLUMNS = ("bookings", "completed", "cancelled")
_MONTH_SCHEMA = (
    "year_month string, bookings bigint, completed bigint, cancelled bigint, revenue double, "
    "ledger array<struct<power: int, units: decimal(38, 0)>>"
)
_UNIT_BITS = 54
_MIN_EXPONENT = -1074

_TRACKED_COLUMNS = ("scheduled_at", "status", "final_price")
_CURRENT_SCHEMA = f"booking_id string, scheduled_at timestamp_ntz, status string, final_price double, {feed.VERSION_SCHEMA}"


def feed_revenue(lines: DataFrame, out_dir: str) -> StreamJob:
    """Maintain the `months` table by adding each newer booking version and retracting the one it replaces.

    Each micro-batch reads the tables as they were before that batch, so it is safe to retry after
    a crash between its writes.
    """
    spark = lines.sparkSession
    months_table = KeyedTable(spark, f"{out_dir}/months", "year_month", _MONTH_SCHEMA)
    current_table = KeyedTable(
        spark, f"{out_dir}/current", "booking_id", _CURRENT_SCHEMA
    )
    rejected_table = KeyedTable(
        spark, f"{out_dir}/rejected", "line_id", feed.REJECTED_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_table(spark, batch_df) as parsed_df:
            existing_df = current_table.read(before=batch_id)
            incoming_df = feed.accepted_lines(parsed_df).select(*existing_df.columns)
            newer_df = select_newer_versions(
                incoming_df, existing_df, "booking_id", feed.VERSION_COLUMNS
            )
            with temporary_table(spark, newer_df) as changes_df:
                run_concurrently(
                    spark,
                    lambda: months_table.replace(
                        _apply_monthly_deltas(
                            months_table.read(before=batch_id), changes_df
                        ),
                        batch_id,
                    ),
                    lambda: current_table.upsert(changes_df, batch_id),
                    lambda: rejected_table.upsert(
                        feed.rejected_lines(parsed_df), batch_id
                    ),
                )

    def read_result() -> DataFrame:
        return months_table.read().drop("ledger")

    return StreamJob(
        spark,
        out_dir,
        feed.parse_feed(lines).writeStream.foreachBatch(process_batch),
        read_result,
    )


def _apply_monthly_deltas(months_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    additions_df = changes_df.select(*_TRACKED_COLUMNS, lit(1).alias("sign"))
    retractions_df = changes_df.select(
        *(f"previous.{name}" for name in _TRACKED_COLUMNS), lit(-1).alias("sign")
    )
    sign = col("sign")

    def when_status(status: str, amount: Column) -> Column:
        return when(has_status(status), amount)

    signed_price = when_status(rules.COMPLETED, sign * col("final_price"))
    exponent = greatest(
        floor(log2(F.abs(signed_price))) - _UNIT_BITS, lit(_MIN_EXPONENT)
    ).cast("int")
    deltas_df = additions_df.union(retractions_df.dropna(subset="scheduled_at")).select(
        year_month("scheduled_at").alias("year_month"),
        sign.alias("bookings"),
        when_status(rules.COMPLETED, sign).alias("completed"),
        when_status(rules.CANCELLED, sign).alias("cancelled"),
        exponent.alias("power"),
        (signed_price / F.pow(2.0, exponent))
        .cast("long")
        .cast("decimal(38, 0)")
        .alias("units"),
    )
    existing_dfs = [
        months_df.select("year_month", *_COUNT_COLUMNS),
        months_df.select("year_month", inline("ledger")),
    ]
    count_aggs = [total(name).alias(name) for name in _COUNT_COLUMNS]
    by_exponent_df = (
        union_by_name([*existing_dfs, deltas_df])
        .groupBy("year_month", "power")
        .agg(*count_aggs, F.sum("units").alias("units"))
    )

    ledger = sort_array(collect_list(when(col("units") != 0, struct("power", "units"))))
    revenue = aggregate(
        ledger,
        lit(0.0),
        lambda acc, entry: acc + entry["units"] * F.pow(2.0, entry["power"]),
    )
    totals_df = by_exponent_df.groupBy("year_month").agg(
        *count_aggs, revenue.alias("revenue"), ledger.alias("ledger")
    )
    return totals_df.where(col("bookings") > 0)
