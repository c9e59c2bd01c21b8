"""Test the generic operators against reference implementations in plain Python and NumPy."""

import random
from datetime import date, timedelta
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, stddev_pop

from leashline.operators import ordering, splits, statistics
from leashline.operators.boosting import (
    BoostingSettings,
    fit_boosted_trees,
    with_prediction,
)
from leashline.operators.grids import DateSpan, explode_weekly_grid
from leashline.operators.intervals import with_overlap_counts
from leashline.operators.joins import with_group_size
from leashline.operators.moments import (
    compute_group_moments,
    compute_weighted_group_moments,
)
from leashline.operators.ordering import (
    index_rows_by_period,
    number_rows,
    with_prefix_sums,
)
from leashline.operators.regions import with_regions
from leashline.operators.ridge import RidgeModel
from leashline.operators.selection import filter_status
from leashline.reports.bookings import recent_bookings, recent_bookings_by_status
from leashline.sources.formats import create_local_table
from tests.builders import at, make_booking, table
from tests.compare import assert_same_rows, pushed_filters, count_scanned_rows


@pytest.fixture(autouse=True)
def many_partitions(configure, monkeypatch):
    """Force multiple partitions, as Spark would otherwise put each small test table in a single one."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr("leashline.operators.ordering.MIN_INPUT_BYTES_PER_RUN", 1)


def test_rows_are_numbered_in_order_across_partitions(spark):
    values = random.Random(1).choices(range(40), k=500) + [7] * 300 + [None]
    numbered_df, row_count = number_rows(
        create_local_table(spark, [[value] for value in values], "x int"), [desc("x")]
    )
    assert row_count == len(values)
    assert sorted(numbered_df.collect()) == list(
        enumerate([*sorted(values[:-1], reverse=True), None])
    )


def test_period_boundaries_are_exact_and_only_boundary_dates_are_sorted(
    spark, monkeypatch
):
    rng = random.Random(7)
    rows = [
        (at("2024-01-01") + timedelta(hours=rng.randrange(2_000)), rng.choice("abc"))
        for _ in range(1_000)
    ]
    sorted_rows = sorted(rows + [rows[0]] * 9)
    duplicate_index = sorted_rows.index(rows[0]) + 4
    date_start_index = sum(ts < at("2024-02-01") for ts, _ in sorted_rows)
    boundaries = [
        0,
        duplicate_index,
        duplicate_index + 2,
        date_start_index,
        1_008,
        1_009,
    ]

    sorted_row_counts = []

    def number_rows_spy(df, order):
        sorted_row_counts.append(df.count())
        return number_rows(df, order)

    monkeypatch.setattr(ordering, "number_rows", number_rows_spy)
    input_df = create_local_table(
        spark,
        rng.sample(sorted_rows, len(sorted_rows)),
        "time timestamp_ntz, id string",
    )
    periods_df, row_count = index_rows_by_period(
        input_df, ["time", "id"], lambda _: boundaries
    )
    expected = [
        (max(start for start in boundaries if start <= index), *row)
        for index, row in enumerate(sorted_rows)
    ]
    assert row_count == 1_009 and sorted(periods_df.collect()) == expected
    assert sum(sorted_row_counts) < 70


def test_prefix_sums_accumulate_across_partitions(spark):
    amounts = random.Random(2).choices(range(-5, 50), k=300)
    df = create_local_table(
        spark, reversed(list(enumerate(amounts))), "place int, amount int"
    )
    result_df = with_prefix_sums(df, ["place"], {"before": F.col("amount")})
    assert [row.before for row in sorted(result_df.collect())] == [
        0,
        *accumulate(amounts[:-1]),
    ]


@pytest.mark.parametrize("hot_from", [2, 30, 1000])
def test_group_sizes_are_independent_of_hot_key_threshold(spark, hot_from):
    keys = (
        [("a", 1)] * 100
        + [(None, 1), ("b", 1)] * 30
        + [("a", None), ("b", 2)] * 2
        + [("c", 3)]
    )
    result_df = with_group_size(
        create_local_table(spark, keys, "x string, y int"), ["x", "y"], "size", hot_from
    )
    assert_same_rows(
        result_df.collect(),
        [(*key, 1 if None in key else keys.count(key)) for key in keys],
    )


def test_overlap_counts_match_brute_force(spark):
    rng = random.Random(3)
    starts = [(row_id, rng.choice("aab"), rng.randrange(60)) for row_id in range(200)]
    intervals = [
        (row_id, key, start, start + rng.choice([1, 1, 2, 30]))
        for row_id, key, start in starts
    ]
    result_df = with_overlap_counts(
        create_local_table(spark, intervals, "id int, key string, a int, b int"),
        "key",
        "a",
        "b",
    )
    expected = [
        (
            row_id,
            key,
            start,
            end,
            sum(k == key and s < end and start < e for _, k, s, e in intervals) - 1,
        )
        for row_id, key, start, end in intervals
    ]
    assert_same_rows(result_df.collect(), expected)


def flood_fill(cells: set) -> list[tuple]:
    labelled, unvisited = [], set(cells)
    while unvisited:
        region = [min(unvisited)]
        unvisited.remove(region[0])
        for row, col in region:
            neighbours = unvisited & set(
                product((row - 1, row, row + 1), (col - 1, col, col + 1))
            )
            unvisited -= neighbours
            region.extend(neighbours)
        labelled += [(*cell, *region[0], len(region)) for cell in region]
    return labelled


SCATTERED_CELLS = set(
    random.Random(4).sample(list(product(range(-20, 20), repeat=2)), 600)
)
SERPENTINE_CELLS = {
    (row, col)
    for row, col in product(range(40), repeat=2)
    if row % 2 == 0 or col == (39 if row % 4 == 1 else 0)
}
BOUNDARY_CELLS = {(0, 9), (1, 0), (2, 9), (2, 0)}


@pytest.mark.parametrize(
    "cells",
    [SCATTERED_CELLS, SERPENTINE_CELLS, BOUNDARY_CELLS],
    ids=["scatter", "snake", "edges"],
)
def test_regions_match_flood_fill_across_tiles(spark, cells):
    regions_df = with_regions(
        create_local_table(spark, cells, "cell_row bigint, cell_col bigint"),
        tile_side=3,
    )
    assert_same_rows(regions_df.collect(), flood_fill(cells))


def test_describe_interpolates_quantiles_and_handles_sparse_columns(spark):
    values = [
        float(value) for value in random.Random(5).choices(range(-30, 200), k=402)
    ]
    rows = [
        (value, 4.0 if index == 0 else None, None) for index, value in enumerate(values)
    ]
    stats_df = statistics.describe_columns(
        create_local_table(spark, rows, "x double, one double, none double"),
        ["x", "one", "none"],
    )
    assert_same_rows(
        stats_df.collect(),
        [
            (
                "x",
                402,
                np.mean(values),
                np.std(values, ddof=1),
                *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
            ),
            ("one", 1, 4.0, None, *[4.0] * 5),
            ("none", 0, *[None] * 7),
        ],
    )


@pytest.mark.parametrize(
    "values",
    [[0.85 + step / 60 for step in range(31)], [1.2, 1.2]],
    ids=["edges", "constant"],
)
def test_histogram_matches_numpy(spark, values):
    bins = sorted(
        statistics.histogram(
            create_local_table(spark, [[value] for value in values], "x double"), "x"
        ).collect()
    )
    counts, edges = np.histogram(values, 30)
    assert [row.row_count for row in bins] == counts.tolist()
    assert [row.lower_edge for row in bins] == edges[:-1].tolist()


def test_correlation_with_constant_column_is_null(spark):
    df = create_local_table(
        spark,
        [(x, 0.1, -2.0 * x) for x in range(50)],
        "x int, flat double, falling double",
    )
    correlations_df = statistics.correlations(
        df, [("x", "flat"), ("flat", "flat"), ("x", "falling")]
    )
    assert [row[2:] for row in correlations_df.collect()] == [
        (50, None),
        (50, None),
        (50, -1.0),
    ]


def test_moments_are_numerically_stable_when_variance_is_small_relative_to_mean(spark):
    rng = np.random.default_rng(8)
    peak = rng.integers(2, size=20_000)
    weights = rng.integers(1, 4, size=20_000)
    values = np.array(
        [
            peak,
            1.18 + 1e-4 * peak * (rng.random(20_000) < 0.002),
            1e8 + rng.normal(20 + peak),
        ]
    )
    df = create_local_table(
        spark,
        zip(*values, weights),
        "peak double, surge double, price double, weight int",
    )
    columns = df.columns[:3]
    correlations = [
        row.correlation for row in statistics.correlation_matrix(df, columns).collect()
    ]
    assert correlations == pytest.approx(np.corrcoef(values).ravel(), abs=1e-9, rel=0)
    moments = compute_weighted_group_moments(df, lit("all"), columns, "weight")["all"]
    assert moments.scatter / moments.size == pytest.approx(
        np.cov(values, fweights=weights, ddof=0), rel=1e-9, abs=0
    )


def test_split_and_fold_boundaries():
    assert splits.train_size(9279) == 7423
    assert splits.first_test_date(DateSpan(date(2023, 1, 1), 731)) == date(2024, 8, 7)
    assert splits.fold_starts(10_965) == [1830, 3657, 5484, 7311, 9138]
    assert splits.fold_starts(5) == []
    with pytest.raises(ValueError):
        splits.train_size(10, fraction=1.0)


@pytest.mark.parametrize("month", [0, 13])
def test_weekly_grid_rejects_invalid_month(spark, month):
    with pytest.raises(ValueError, match="month"):
        explode_weekly_grid(spark.range(1), month)


def test_recent_bookings_status_filter_and_limit(spark):
    rows = [
        make_booking("B2"),
        make_booking("B1"),
        make_booking("B3", "2024-02-01", status="cancelled"),
        make_booking("B4", status=None),
    ]
    bookings_df = table(spark, "bookings", rows)
    assert [
        filter_status(bookings_df, status).count()
        for status in (None, "", "completed", "Completed")
    ] == [4, 4, 2, 0]
    assert [
        row.booking_id for row in recent_bookings(bookings_df, limit=2).collect()
    ] == ["B3", "B1"]
    assert recent_bookings_by_status(bookings_df, limit=0).isEmpty()
    for limit in (-1, 501):
        with pytest.raises(ValueError, match="limit"):
            recent_bookings(bookings_df, limit=limit)


def test_recent_bookings_queries_push_down_filters(sample):
    assert "GreaterThanOrEqual(scheduled_at" in pushed_filters(
        recent_bookings_by_status(sample["bookings"])
    )
    assert "EqualTo(status,no_show)" in pushed_filters(
        recent_bookings(sample["bookings"], "no_show")
    )


def test_recent_bookings_by_status_scans_few_wide_rows(sample, out_dir, configure):
    sample["bookings"].write.option("parquet.page.row.count.limit", 100).parquet(
        out_dir
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    assert (
        count_scanned_rows(
            recent_bookings_by_status(sample.spark.read.parquet(out_dir), limit=5)
        )
        < 1_000
    )


@pytest.fixture
def regression_rows(spark):
    """Return regression data with two independent features, one collinear with them, and one constant."""
    a, b, noise = np.random.default_rng(6).normal(size=(3, 300))
    rows = zip(
        a * 5 + 100, b, a + 2 * b, [0.1] * 300, 3 * a - b + noise, [0, 1, 2] * 100
    )
    return create_local_table(
        spark, rows, "a double, b double, both double, flat double, y double, part int"
    )


@pytest.mark.parametrize("alpha", [0.1, 50.0])
def test_ridge_from_merged_moments_matches_mllib(
    spark, regression_rows, alpha, out_dir
):
    features = ["a", "b", "both", "flat"]
    moments = compute_group_moments(regression_rows, F.col("part"), [*features, "y"])
    model = RidgeModel.fit(moments[0] + moments[1] + moments[2], features, "y", alpha)

    # MLlib averages the loss and scales the label, so alpha must be rescaled to get the equivalent regParam.
    reg_param = alpha * regression_rows.agg(stddev_pop("y")).first()[0] / 300
    assembled_df = VectorAssembler(
        inputCols=features[:3], outputCol="features"
    ).transform(regression_rows)
    mllib_model = LinearRegression(
        labelCol="y", solver="normal", regParam=reg_param
    ).fit(assembled_df)
    intercept, coefficients = model.unscaled()
    assert [intercept, *coefficients] == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients, 0.0], rel=1e-7
    )
    assert (model.means[3], model.scales[3], model.coefficients[3]) == (0.1, 1.0, 0.0)

    model.save(spark, out_dir)
    assert RidgeModel.load(spark, out_dir) == model
    with pytest.raises(ValueError, match="positive"):
        RidgeModel.fit(moments[0], features, "y", 0)


def test_each_additional_tree_shrinks_residual_by_learning_rate(spark):
    rows = [(a, b, 10.0 * a + 2.0 * b) for a, b in product((0, 1), repeat=2)]
    df = create_local_table(spark, rows, "a int, b int, y double")
    model = fit_boosted_trees(
        df, ["a", "b"], "y", BoostingSettings(trees=3, depth=1, rate=0.1)
    )
    errors = [
        abs(row.y - row.predicted) for row in with_prediction(model, df).collect()
    ]
    assert errors == pytest.approx([0.9**2] * 4)


def test_boosting_is_independent_of_row_order(regression_rows):
    def fit_and_predict(train_df):
        model = fit_boosted_trees(
            train_df,
            ["a", "b"],
            "y",
            BoostingSettings(trees=3, depth=2, rate=0.5, subsample=0.5),
        )
        return with_prediction(model, regression_rows).collect()

    assert_same_rows(
        fit_and_predict(regression_rows),
        fit_and_predict(regression_rows.orderBy("y").coalesce(3)),
    )
