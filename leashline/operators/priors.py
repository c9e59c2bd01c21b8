"""Priors: the historical mean of a label for each hour of the week, used as an input to both models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from leashline.operators.joins import broadcast_if_small
from leashline.sources.formats import read_csv, write_csv

WEEKLY_SLOT_KEYS = ("hour_of_day", "day_of_week")


@dataclass(frozen=True)
class Prior:
    """Computes, stores and joins a prior: the mean of `label`, exposed to models as `column`."""

    label: str
    column: str
    fallback: float

    def compute(
        self, df: DataFrame, *keys: str, weight: str | None = None
    ) -> DataFrame:
        """Compute the mean label per hour of the week and any extra grouping `keys`, for use with `attach`."""
        mean = (
            F.sum(col(self.label) * col(weight)) / F.sum(weight)
            if weight
            else avg(self.label)
        )
        return broadcast_if_small(
            df.groupBy(*keys, *WEEKLY_SLOT_KEYS).agg(mean.alias(self.column))
        )

    def attach(
        self, df: DataFrame, prior_df: DataFrame, fallback: float | None = None
    ) -> DataFrame:
        """Left-join the prior, using all other columns of `prior_df` as join keys. Unmatched rows get the fallback.

        If `df` already has the prior column, it is returned unchanged.
        """
        if self.column in df.columns:
            return df
        join_keys = [name for name in prior_df.columns if name != self.column]
        prior_value = coalesce(
            self.column, lit(self.fallback if fallback is None else fallback)
        )
        return df.join(prior_df, join_keys, "left").select(
            *df.columns, prior_value.alias(self.column)
        )

    def fill_own(self, df: DataFrame, training_mean: float) -> DataFrame:
        """Fill nulls in the prior column with `training_mean`, if `df` has that column."""
        if self.column not in df.columns:
            return df
        return df.withColumn(
            self.column, coalesce(col(self.column).cast("double"), lit(training_mean))
        )

    def save(self, prior_df: DataFrame, directory: str) -> None:
        write_csv(
            prior_df.hint("rebalance").sortWithinPartitions(*WEEKLY_SLOT_KEYS),
            f"{directory}/prior",
        )

    def read(self, spark: SparkSession, directory: str) -> DataFrame:
        return read_csv(
            spark,
            f"{directory}/prior",
            f"hour_of_day int, day_of_week int, {self.column} double",
        )

    def load(self, spark: SparkSession, directory: str) -> DataFrame:
        """Load the saved prior for use with `attach`. The result is unaffected if a later run overwrites its files."""
        return broadcast_if_small(self.read(spark, directory))
