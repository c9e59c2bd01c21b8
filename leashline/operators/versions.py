"""Select the latest version of each record, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from leashline.operators.joins import mentioned_in


def select_newer_versions(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    version_columns: Sequence[str],
) -> DataFrame:
    """Return the latest incoming row for each key, unless the existing row is at least as recent.

    The existing row that it replaces, if any, is included as the `previous` struct column.
    """
    version = struct(*version_columns)
    latest_df = incoming_df.groupBy(key).agg(
        max_by(struct(*incoming_df.drop(key).columns), version).alias("row")
    )
    previous_df = mentioned_in(existing_df, incoming_df, key).select(
        key, struct(*existing_df.columns).alias("previous")
    )
    # A missing or unversioned row yields null fields, which sort before any non-null version.
    existing_version = struct(*(f"previous.{name}" for name in version_columns))
    return (
        latest_df.select(key, "row.*")
        .join(previous_df, key, "left")
        .where(version > existing_version)
    )
