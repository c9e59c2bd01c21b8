"""Filtering and deduplication helpers shared by most jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from leashline import rules


def has_status(status: str) -> Column:
    return col("status") == status


def filter_status(bookings_df: DataFrame, status: str | None) -> DataFrame:
    """Filter bookings by exact status. Return all bookings if `status` is None or empty."""
    return bookings_df.where(has_status(status)) if status else bookings_df


def completed(bookings_df: DataFrame) -> DataFrame:
    return filter_status(bookings_df, rules.COMPLETED)


def deduplicate_by_key(df: DataFrame, key: str, *columns: str | Column) -> DataFrame:
    """Return one row per `key` with the given columns. Rows that share a key must be exact duplicates.

    Under that assumption DISTINCT is sufficient. It runs as a hash aggregate that removes
    duplicates before the shuffle, whereas `dropDuplicates` on string columns would sort.
    """
    return df.select(key, *columns).distinct()
