"""Ingest the nightly feed and merge it into the bookings table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from leashline.operators.joins import union_by_name
from leashline.operators.versions import select_newer_versions
from leashline.session import run_concurrently
from leashline.sources import feed
from leashline.sources.formats import write_parquet
from leashline.sources.keyed_table import KeyedTable
from leashline.sources.schemas import BOOKING_COLUMNS, SCHEMAS
from leashline.sources.workspace import temporary_table


def ingest_feed(lines_df: DataFrame, out_dir: str) -> DataFrame:
    """Write parsed rows to `accepted` and malformed lines to `rejected`, and return the result for each line."""
    spark = lines_df.sparkSession
    with temporary_table(spark, feed.parse_feed(lines_df)) as parsed_df:
        output_dfs = run_concurrently(
            spark,
            lambda: write_parquet(
                feed.accepted_lines(parsed_df), f"{out_dir}/accepted"
            ),
            lambda: write_parquet(
                feed.rejected_lines(parsed_df), f"{out_dir}/rejected"
            ),
        )
    return union_by_name(output_dfs).select(
        "line_id", "reject_reason", *BOOKING_COLUMNS
    )


class BookingStore:
    """Stores the current version of each booking, along with the rejected feed lines.

    Each row records its source line, so batches can be replayed or arrive out of order:
    an older version never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{SCHEMAS['bookings'].toDDL()}, origin string, {feed.VERSION_SCHEMA}"
        self.bookings = KeyedTable(spark, f"{folder}/bookings", "booking_id", schema)
        self.rejected = KeyedTable(
            spark, f"{folder}/rejected", "line_id", feed.REJECTED_SCHEMA
        )

    def exists(self) -> bool:
        return self.bookings.exists()

    def initialize(self, bookings_df: DataFrame) -> None:
        """Overwrite the table with the given bookings, dropping exact duplicates."""
        self.bookings.replace(bookings_df.distinct().withColumn("origin", lit("kept")))

    def merge(self, lines_df: DataFrame) -> None:
        """Upsert one feed batch. Only new or updated bookings are written."""
        spark = self.bookings.spark
        previous_origin = col("previous.origin")
        origin = when(previous_origin != "inserted", "updated").otherwise("inserted")
        existing_df = self.bookings.read().select(
            "booking_id", "origin", *feed.VERSION_COLUMNS
        )
        with temporary_table(spark, feed.parse_feed(lines_df)) as parsed_df:
            changes_df = select_newer_versions(
                feed.accepted_lines(parsed_df),
                existing_df,
                "booking_id",
                feed.VERSION_COLUMNS,
            )
            run_concurrently(
                spark,
                lambda: self.bookings.upsert(changes_df.withColumn("origin", origin)),
                lambda: self.rejected.upsert(feed.rejected_lines(parsed_df)),
            )

    def read(self) -> DataFrame:
        """Return each booking with its `origin` ('kept', 'updated' or 'inserted') and source `line_id`."""
        return self.bookings.read().drop("exported_at")
