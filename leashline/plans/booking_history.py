"""Maintain an SCD Type 2 history of bookings from the feed: every version with its validity period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, lit, max_by, struct, when

from leashline.operators.joins import mentioned_in, splittable, union_by_name
from leashline.operators.ordering import number_rows
from leashline.session import run_concurrently
from leashline.sources import feed
from leashline.sources.keyed_table import KeyedTable
from leashline.sources.schemas import BOOKING_COLUMNS, SCHEMAS
from leashline.sources.workspace import materialize, releasing_intermediates

_SOURCE_COLUMNS = (*BOOKING_COLUMNS, *feed.VERSION_COLUMNS)
_DERIVED_SCHEMA = "version_no int, valid_to timestamp_ntz, changed_columns string"
_VERSION_ORDER = ("booking_id", "exported_at")


class BookingHistory:
    """Booking version history that tolerates replayed and out-of-order batches.

    Late-arriving lines are inserted in version order. A line that changes nothing does not create a
    version. It is still stored, with a null `version_no`, because it becomes a version if a late line
    with different values is inserted directly before it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            f"{SCHEMAS['bookings'].toDDL()}, {feed.VERSION_SCHEMA}, {_DERIVED_SCHEMA}"
        )
        self.lines = KeyedTable(spark, f"{folder}/history", "booking_id", schema)
        self.rejected = KeyedTable(
            spark, f"{folder}/rejected", "line_id", feed.REJECTED_SCHEMA
        )

    def exists(self) -> bool:
        return self.lines.exists()

    def initialize(self, bookings_df: DataFrame) -> None:
        """Overwrite the history with each distinct booking as version 1, with an unbounded validity period."""
        null_columns = dict.fromkeys(
            [*feed.VERSION_COLUMNS, "valid_to", "changed_columns"], lit(None)
        )
        self.lines.replace(
            bookings_df.distinct().withColumns(null_columns | {"version_no": lit(1)})
        )

    @releasing_intermediates()
    def merge(self, lines_df: DataFrame) -> None:
        """Merge one feed batch. Only the histories of the bookings in the batch are rewritten."""
        parsed_df = materialize(feed.parse_feed(lines_df))
        incoming_df = feed.accepted_lines(parsed_df)
        existing_df = mentioned_in(
            self.lines.read().select(*_SOURCE_COLUMNS), incoming_df, "booking_id"
        )
        run_concurrently(
            self.lines.spark,
            lambda: self.lines.upsert(
                _build_version_history(existing_df.unionByName(incoming_df))
            ),
            lambda: self.rejected.upsert(feed.rejected_lines(parsed_df)),
        )

    def read(self) -> DataFrame:
        """Return each version with all booking columns, its validity period and its `changed_columns`."""
        return (
            self.lines.read()
            .dropna(subset="version_no")
            .withColumnRenamed("exported_at", "valid_from")
        )


def _build_version_history(lines_df: DataFrame) -> DataFrame:
    """Deduplicate feed lines and derive `version_no`, `valid_to` and `changed_columns`.

    Adjacent rows are matched with a self-join on row number instead of a window, so the lines of
    one booking can be spread across many tasks.
    """
    latest_line = max_by(
        struct(*lines_df.drop(*_VERSION_ORDER).columns), struct("line_id")
    ).alias("line")
    deduped_df = materialize(
        lines_df.groupBy(*_VERSION_ORDER)
        .agg(latest_line)
        .select(*_VERSION_ORDER, "line.*")
    )

    column_diffs = (
        when(~col(name).eqNullSafe(col("other")[name]), name)
        for name in BOOKING_COLUMNS
    )
    changed_columns = when(isnotnull("other"), concat_ws(",", *column_diffs)).alias(
        "changed_columns"
    )
    diff_df = materialize(
        _with_adjacent_row(number_rows(deduped_df, _VERSION_ORDER).rows, -1).select(
            *_SOURCE_COLUMNS, changed_columns
        )
    )
    is_unchanged = col("changed_columns").eqNullSafe("")

    versions_df = number_rows(diff_df.where(~is_unchanged), _VERSION_ORDER).rows
    first_index_df = splittable(
        versions_df.groupBy("booking_id").agg(F.min("row_index").alias("first"))
    )
    version_no = (col("row_index") - col("first") + 1).cast("int")
    scd_columns = {"version_no": version_no, "valid_to": col("other.exported_at")}
    return union_by_name(
        [
            _with_adjacent_row(versions_df, 1)
            .join(first_index_df, "booking_id")
            .withColumns(scd_columns),
            diff_df.where(is_unchanged),
        ]
    )


def _with_adjacent_row(numbered_df: DataFrame, offset: int) -> DataFrame:
    """Add the `other` struct: the same booking's row at `row_index + offset`, or null if there is none."""
    shifted_index = (col("row_index") - offset).alias("row_index")
    adjacent_df = numbered_df.select(
        "booking_id", shifted_index, struct(*_SOURCE_COLUMNS).alias("other")
    )
    return numbered_df.join(adjacent_df, ["booking_id", "row_index"], "left")
