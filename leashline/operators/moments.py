"""Means and co-moments of many columns, aggregated per group by Spark and merged on the driver.

These are sufficient statistics for correlations and linear models, and they can be merged exactly
across groups (Chan, Golub and LeVeque, 1979). A single pass therefore covers any number of
overlapping row sets, such as expanding-window folds.
"""

from collections import defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    posexplode,
)

from leashline.sources.workspace import temporary_table


@dataclass(frozen=True)
class Moments:
    """Per-column mean, minimum and maximum over `size` rows, plus the scatter matrix."""

    columns: tuple[str, ...]
    size: int
    means: np.ndarray
    scatter: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        size = self.size + other.size
        delta = other.means - self.means
        return Moments(
            self.columns,
            size,
            self.means + delta * (other.size / size),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.size * other.size / size),
            np.minimum(self.lows, other.lows),
            np.maximum(self.highs, other.highs),
        )

    def of(self, columns: Sequence[str]) -> "Moments":
        """Return the moments for a subset of columns, in the given order."""
        indices = [self.columns.index(name) for name in columns]
        scatter = self.scatter[np.ix_(indices, indices)]
        return Moments(
            tuple(columns),
            self.size,
            self.means[indices],
            scatter,
            self.lows[indices],
            self.highs[indices],
        )

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the columns whose values differ by more than floating-point error."""
        return ~np.isclose(self.lows, self.highs, rtol=1e-12, atol=0) & (
            np.diag(self.scatter) > 0
        )


def compute_group_moments(
    df: DataFrame, group: Column, columns: Sequence[str]
) -> dict[Hashable, Moments]:
    """Compute moments for a small number of groups in a single aggregation. Nulls are treated as 0.

    Values are shifted by those of an arbitrary row, and Spark computes covariances from deviations around a
    running mean. Results therefore stay accurate even if a column's spread is tiny relative to its mean.
    """
    numeric_df, aliases = _select_numeric_columns(df, group, columns)
    offsets = df.select(*columns).dropna().first() or [0] * len(aliases)
    shifted = [col(alias) - offset for alias, offset in zip(aliases, offsets)]
    upper_indices = np.triu_indices(len(aliases))
    stats_df = numeric_df.groupBy("group").agg(
        count("*"),
        array(*(covar_pop(shifted[i], shifted[j]) for i, j in zip(*upper_indices))),
        array(*(avg(column) + offset for column, offset in zip(shifted, offsets))),
        *(array(*map(agg_fn, aliases)) for agg_fn in (F.min, F.max)),
    )
    moments_by_group = {}
    for key, size, covariances, means, mins, maxs in stats_df.collect():
        scatter = np.zeros((len(aliases), len(aliases)))
        scatter[upper_indices] = scatter[upper_indices[::-1]] = np.multiply(
            covariances, size
        )
        moments_by_group[key] = _build_moments(
            columns, size, means, scatter, mins, maxs
        )
    return moments_by_group


def compute_weighted_group_moments(
    df: DataFrame, group: Column, columns: Sequence[str], weight: str
) -> dict[Hashable, Moments]:
    """Compute moments like `compute_group_moments`, counting each row `weight` times.

    Values are centered before they are multiplied. Each row is exploded into one row per column, which
    keeps the aggregation narrow regardless of the number of columns.
    """
    numeric_df, aliases = _select_numeric_columns(
        df, group, columns, col(weight).alias("weight")
    )
    row_weight = col("weight")
    with temporary_table(df.sparkSession, numeric_df) as materialized_df:
        means = array(
            *(F.sum(row_weight * col(alias)) / F.sum(row_weight) for alias in aliases)
        )
        means_df = materialized_df.groupBy("group").agg(means.alias("at"))
        deviations = [
            col(alias) - col("at")[index] for index, alias in enumerate(aliases)
        ]
        column_mean = col("at")[col("index")]
        weighted_deviation = row_weight * (col("value") - column_mean)
        stats_rows = (
            materialized_df.join(broadcast(means_df), "group")
            .select("*", posexplode(array(*aliases)).alias("index", "value"))
            .groupBy("group", "index")
            .agg(
                F.sum(row_weight),
                F.max(column_mean) + F.sum(weighted_deviation) / F.sum(row_weight),
                array(
                    *(F.sum(weighted_deviation * deviation) for deviation in deviations)
                ),
                F.min("value"),
                F.max("value"),
            )
            .collect()
        )
    stats_by_group = defaultdict(list)
    for key, _, size, *stats in sorted(stats_rows, key=lambda row: row["index"]):
        stats_by_group[key, size].append(stats)
    return {
        key: _build_moments(columns, size, *zip(*stats))
        for (key, size), stats in stats_by_group.items()
    }


def _select_numeric_columns(
    df: DataFrame, group: Column, columns: Sequence[str], *extra_cols: Column
) -> tuple[DataFrame, list[str]]:
    aliases = [f"x{index}" for index in range(len(columns))]
    value_cols = (
        coalesce(col(column).cast("double"), lit(0.0)).alias(alias)
        for column, alias in zip(columns, aliases)
    )
    return df.select(group.alias("group"), *value_cols, *extra_cols), aliases


def _build_moments(columns, size, means, scatter, mins, maxs) -> Moments:
    """Build `Moments`, giving each constant column its exact value as the mean and zero scatter."""
    mins, maxs = np.array(mins), np.array(maxs)
    scatter = np.where(np.outer(mins < maxs, mins < maxs), scatter, 0.0)
    return Moments(
        tuple(columns), size, np.clip(means, mins, maxs), scatter, mins, maxs
    )
