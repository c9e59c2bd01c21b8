"""Convert raw requests into bookings: validate, add the client location, assign a walker and price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from leashline.functions.calendar import calendar_columns
from leashline.functions.numeric import first_match
from leashline.marketplace.assignment import (
    Roster,
    with_client_location,
    with_assigned_walker,
)
from leashline.operators.joins import join_service_catalog, union_by_name
from leashline.pricing.tariff import with_rule_price
from leashline.session import run_concurrently
from leashline.sources.formats import write_parquet
from leashline.sources.keyed_table import KeyedTable
from leashline.sources.schemas import SCHEMAS
from leashline.sources.tables import Tables
from leashline.sources.workspace import materialize, releasing_intermediates

# A new booking consists of the request columns plus the columns derived during intake.
_REQUEST_COLUMNS = ("client_id", "pet_id", "service_type", "scheduled_at")
_DERIVED_COLUMNS = (
    "walker_id",
    "zip",
    "lat",
    "lng",
    "duration_min",
    "base_price",
    "surge_multiplier",
    "final_price",
    "hour_of_day",
    "day_of_week",
    "month",
    "is_peak_hour",
    "is_weekend",
)
_NEW_BOOKING_SCHEMA = "request_id bigint, " + ", ".join(
    f"{name} {SCHEMAS['bookings'][name].dataType.simpleString()}"
    for name in (*_REQUEST_COLUMNS, *_DERIVED_COLUMNS)
)


def open_new_bookings_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/bookings", "request_id", _NEW_BOOKING_SCHEMA)


def validate_booking_requests(
    requests_df: DataFrame, owners_df: DataFrame, catalog_df: DataFrame
) -> DataFrame:
    """Add the client location, the service duration and base price, and `reject_reason` (null if valid)."""
    enriched_df = with_client_location(requests_df, owners_df)
    reject_reason = first_match(
        [
            (isnull("client_known"), "unknown_client"),
            (isnull("base_price"), "unknown_service"),
            (isnull("scheduled_at"), "no_time"),
        ]
    )
    return join_service_catalog(
        enriched_df, catalog_df, "duration_min", "base_price"
    ).withColumn("reject_reason", reject_reason)


@releasing_intermediates()
def take_in_requests(tables: Tables, out_dir: str) -> DataFrame:
    """Upsert valid requests into `bookings`, write invalid ones to `rejected`, and return both.

    Reruns are idempotent: already booked requests are skipped, so they are never duplicated,
    reassigned or repriced. Rejected requests are retried on every run.
    """
    spark = tables.spark
    requests_df = tables["booking_requests"]
    bookings_table = open_new_bookings_table(spark, out_dir)
    pending_df = requests_df.distinct().join(
        bookings_table.read(), "request_id", "left_anti"
    )
    validated_df, roster = run_concurrently(
        spark,
        lambda: materialize(
            validate_booking_requests(
                pending_df, tables["pet_owners"], tables["service_catalog"]
            )
        ),
        lambda: Roster.of(tables["walkers"]),
    )
    assigned_df = with_assigned_walker(
        validated_df.where(isnull("reject_reason")), roster
    )
    bookings_table.upsert(
        with_rule_price(assigned_df).withColumns(calendar_columns(col("scheduled_at")))
    )
    invalid_df = validated_df.dropna(subset="reject_reason").select(
        *requests_df.columns, "reject_reason"
    )
    rejected_df = write_parquet(invalid_df, f"{out_dir}/rejected")
    return union_by_name([bookings_table.read(), rejected_df]).select(
        "request_id", "reject_reason", *_DERIVED_COLUMNS
    )
