"""Exact descriptive statistics for any columns: frequencies, quartiles, histograms, correlations."""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    greatest,
    isnotnull,
    length,
    lit,
    nvl2,
    row_number,
    sqrt,
    stack,
    try_divide,
    when,
)

from leashline.functions.numeric import bucket_index
from leashline.operators.joins import union_by_name
from leashline.operators.moments import compute_group_moments
from leashline.operators.ordering import report_row_number, with_prefix_sums
from leashline.sources.formats import create_local_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    scales: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the count, share and position of each non-null value of categorical columns in one scan.

    Values are ordered by descending frequency, except in the ordinal columns listed in `scales`,
    which are ordered numerically. If given, `weight` names a column of frequency weights.
    """
    counts_df = _count_values(df, columns, "string", weight)
    column_window = Window.partitionBy("column_name")
    ordinal_value = when(col("column_name").isin(*scales), col("value").cast("double"))
    return counts_df.withColumns(
        {
            "share": col("row_count") / F.sum("row_count").over(column_window),
            "position": row_number().over(
                column_window.orderBy(ordinal_value, desc("row_count"), "value")
            ),
        }
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and interpolated quartiles per numeric column.

    Spark's exact `percentile` collects all distinct values in one task. To avoid that, the distinct
    values are ranked across the cluster and the quartiles are selected by rank.
    """
    counts_df = _count_values(df, columns, "double")
    value, weight = col("value"), col("row_count")
    ranked_df = with_prefix_sums(
        counts_df, ["column_name", "value"], {"rows_before": weight}
    )
    totals_df = ranked_df.groupBy("column_name").agg(
        F.sum(weight).alias("value_count"),
        (F.sum(value * weight) / F.sum(weight)).alias("mean"),
        F.min("rows_before").alias("first_rank"),
    )
    rank = col("rows_before") - col("first_rank")
    last_rank = col("value_count") - 1

    def quantile(fraction: float) -> Column:
        target_rank = last_rank * fraction
        lower, upper = (
            F.max(when(rank <= round_fn(target_rank), value))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * (target_rank - floor(target_rank))

    # Safe to broadcast: the totals have one row per column, regardless of table size.
    stats_df = (
        ranked_df.join(broadcast(totals_df), "column_name")
        .groupBy("column_name", "value_count", "mean")
        .agg(
            sqrt(
                try_divide(F.sum(weight * (value - col("mean")) ** 2), last_rank)
            ).alias("std"),
            F.min(value).alias("min_value"),
            *(quantile(fraction).alias(name) for name, fraction in QUARTILES.items()),
            F.max(value).alias("max_value"),
        )
    )
    columns_df = create_local_table(
        df.sparkSession, [[name] for name in columns], "column_name string"
    )
    return columns_df.join(stats_df, "column_name", "left").fillna(0, ["value_count"])


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Count values in equal-width bins between the column's min and max, and include the overall mean.

    Bins are half-open, [lower, upper), except for the last, which includes its upper edge. A constant
    column uses a range of 0.5 on either side of its value. A column with no values yields no bins.
    """
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, got {bins}")
    values_df = df.select(col(column).cast("double").alias("value")).dropna()
    low, high, mean = values_df.agg(
        F.min("value"), F.max("value"), avg("value")
    ).first()
    edges = []
    if mean is not None:
        low, high = (low - 0.5, high + 0.5) if low == high else (low, high)
        edges = [low + index * ((high - low) / bins) for index in range(bins)] + [high]
    bins_df = create_local_table(
        df.sparkSession,
        zip(range(bins), edges, edges[1:]),
        "bin int, lower_edge double, upper_edge double",
    )
    counts_df = (
        values_df.select(bucket_index(col("value"), edges[1:-1]).alias("bin"))
        .groupBy("bin")
        .count()
    )
    return bins_df.join(counts_df, "bin", "left").select(
        *bins_df.columns,
        coalesce("count", lit(0)).alias("row_count"),
        lit(mean).cast("double").alias("mean"),
    )


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are non-null.

    Moments are aggregated in one pass, grouped by a bitmask of non-null columns. Each pair then merges
    the groups in which both of its columns are non-null. A constant column yields null, whereas Spark's
    built-in `corr` would fail the job.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    bits = {name: 1 << index for index, name in enumerate(columns)}
    moments_by_mask = compute_group_moments(
        df, sum(nvl2(name, lit(bits[name]), lit(0)) for name in columns), columns
    )

    def pearson(a: str, b: str) -> tuple[int, float | None]:
        partials = [
            moments.of([a, b])
            for mask, moments in moments_by_mask.items()
            if mask & bits[a] and mask & bits[b]
        ]
        if not partials:
            return 0, None
        merged = reduce(operator.add, partials)
        (s_aa, s_ab), (_, s_bb) = merged.scatter.tolist()
        return merged.size, (
            max(-1.0, min(1.0, s_ab / math.sqrt(s_aa * s_bb)))
            if merged.varies.all()
            else None
        )

    return create_local_table(
        df.sparkSession,
        [(a, b, *pearson(*sorted((a, b)))) for a, b in pairs],
        "column_a string, column_b string, pair_rows bigint, correlation double",
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation matrix with one row per ordered column pair, including the diagonal."""
    return correlations(df, list(product(columns, repeat=2)))


def target_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Rank features by their absolute correlation with `target`."""
    correlations_df = correlations(df, [(feature, target) for feature in features])
    sort_order = F.abs("correlation").desc_nulls_last()
    return correlations_df.select(
        col("column_a").alias("feature"),
        "correlation",
        report_row_number(sort_order, "column_a").alias("position"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, non-null and distinct counts per column, plus total characters for string columns.

    All columns are profiled in one scan. Each cell is unpivoted into a row with one slot column per
    data type, so values are compared in their native type rather than as strings.
    """
    dtypes = dict(df.dtypes)
    slots = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(dict.fromkeys(["string", *dtypes.values()]))
    }
    stack_exprs = [
        expr
        for index, (name, column_type) in enumerate(dtypes.items())
        for expr in (
            lit(index),
            *(
                col(name) if dtype == column_type else lit(None).cast(dtype)
                for dtype in slots
            ),
        )
    ]
    unpivoted_df = df.select(
        stack(lit(len(dtypes)), *stack_exprs).alias("column", *slots.values())
    )
    is_non_null = greatest(lit(False), *(isnotnull(slot) for slot in slots.values()))
    stats_df = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy("column")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_non_null, col("count"))).alias("filled_count"),
            count_if(is_non_null).alias("distinct_count"),
            F.sum(length(slots["string"]) * col("count")).alias("text_chars"),
        )
    )
    columns_df = create_local_table(
        df.sparkSession,
        [
            (index, name, dtype == "string")
            for index, (name, dtype) in enumerate(dtypes.items())
        ],
        "column int, column_name string, is_text boolean",
    )
    profile_df = columns_df.join(stats_df, "column", "left").fillna(0)
    return profile_df.withColumn(
        "text_chars", when(col("is_text"), col("text_chars"))
    ).drop("column", "is_text")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        profile_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def _count_values(
    df: DataFrame, columns: Sequence[str], dtype: str, weight: str | None = None
) -> DataFrame:
    row_weight = col(weight) if weight else lit(1)
    typed_df = df.select(
        row_weight.alias("_times"), *(col(name).cast(dtype) for name in columns)
    )
    unpivoted_df = typed_df.unpivot(
        "_times", list(columns), "column_name", "value"
    ).dropna()
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.sum("_times").alias("row_count")
    )
