"""Check that the approximate reports stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit

from leashline.reports.clients import approx_active_clients
from leashline.reports.distributions import approx_price_quantiles
from tests.compare import query_rows


def test_price_quantiles_are_observed_values_within_rank_error(tables):
    exact_sql = """
        SELECT coalesce(year_month, 'all'), service_type, list(final_price ORDER BY final_price)
        FROM (SELECT *, strftime(scheduled_at, '%Y-%m') AS year_month FROM bookings)
        WHERE status = 'completed' AND final_price IS NOT NULL
        GROUP BY service_type, ROLLUP (year_month)
    """
    prices_by_group = {row[:2]: row[2] for row in query_rows(exact_sql, tables.folder)}
    estimates = approx_price_quantiles(tables["bookings"]).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(prices)) for key, prices in prices_by_group.items()
    )
    for row in estimates:
        prices, tolerance = prices_by_group[row[:2]], 0.001 * row.price_count + 1
        for quantile, price in zip((0.25, 0.5, 0.75, 0.99), row[3:]):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.price_count
                <= max_rank + tolerance
            )


def test_client_estimates_are_within_tolerance_at_every_grain_and_ignore_duplicates(
    tables,
):
    exact_sql = """
        SELECT ['zip_month', 'zip', 'month', 'total'][grouping(zip, year_month) + 1],
               coalesce(zip, 'all'), coalesce(year_month, 'all'), count(*), count(DISTINCT client_id)
        FROM (SELECT *, strftime(scheduled_at, '%Y-%m') AS year_month FROM bookings)
        WHERE status = 'completed' AND zip IS NOT NULL
        GROUP BY CUBE (zip, year_month)
    """
    bookings = tables["bookings"]
    estimates = approx_active_clients(bookings).collect()
    exact_counts = {row[:4]: row[4] for row in query_rows(exact_sql, tables.folder)}
    assert {row[:4]: row[4] for row in estimates} == pytest.approx(
        exact_counts, rel=0.03, abs=1
    )
    estimates_with_duplicates = approx_active_clients(
        bookings.union(bookings)
    ).collect()
    assert {row[:3]: row[4] for row in estimates_with_duplicates} == {
        row[:3]: row[4] for row in estimates
    }


def test_high_cardinality_client_estimates_ignore_duplicates_and_row_order(spark):
    bookings = spark.range(200_000, numPartitions=1).select(
        col("id").cast("string").alias("client_id"),
        lit("completed").alias("status"),
        lit("01000").alias("zip"),
        lit("2024-01-01").cast("timestamp_ntz").alias("scheduled_at"),
    )
    variants = (bookings, bookings.union(bookings).repartition(7))
    (estimate,) = {
        row.active_clients
        for df in variants
        for row in approx_active_clients(df).collect()
    }
    assert estimate == pytest.approx(200_000, rel=0.03)
