"""Compare booking demand with the supply of resident walkers in each zip code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct

from leashline.functions.calendar import truncate_to_hour, year_month
from leashline.operators.selection import completed, deduplicate_by_key


def compute_supply_pressure(bookings: DataFrame, walkers: DataFrame) -> DataFrame:
    """Per zip and month, compute the peak hour, hours with more bookings than walkers, and non-resident coverage."""
    completed_df = deduplicate_by_key(
        completed(bookings).dropna(subset="zip"),
        "booking_id",
        "zip",
        "walker_id",
        "scheduled_at",
    )
    home_zips = walkers.select(
        col("user_id").alias("walker_id"), col("zip").alias("home_zip")
    )
    hourly_demand = (
        completed_df.join(home_zips, "walker_id", "left")
        .groupBy("zip", truncate_to_hour("scheduled_at").alias("slot"))
        .agg(
            count("*").alias("load"),
            count_if(col("home_zip") != col("zip")).alias("from_outside"),
        )
    )
    resident_counts = walkers.groupBy("zip").agg(count("*").alias("resident_walkers"))
    load = col("load")
    return (
        hourly_demand.join(resident_counts, "zip", "left")
        .fillna(0, ["resident_walkers"])
        .groupBy("zip", year_month("slot").alias("year_month"))
        .agg(
            F.sum(load).alias("bookings"),
            F.max("resident_walkers").alias("resident_walkers"),
            min_by("slot", struct(-load, "slot")).alias("busiest_slot"),
            F.max(load).alias("busiest_slot_bookings"),
            count_if(load > col("resident_walkers")).alias("overloaded_slots"),
            F.sum("from_outside").alias("served_from_outside"),
        )
    )
