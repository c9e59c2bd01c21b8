import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from leashline.demand.model import demand_level
from leashline.functions import calendar, text
from leashline.functions.encoding import cyclic_columns, one_hot_columns
from leashline.functions.geo import great_circle_km
from leashline.functions.numeric import bucket_index, clip, round_exact
from leashline.pricing.tariff import price_explanation, price_tier, with_price
from leashline.sources.formats import create_local_table
from tests.builders import at


def apply(spark, func, values, data_type="double"):
    df = create_local_table(spark, [[value] for value in values], f"x {data_type}")
    return [row[0] for row in df.select(func(col("x"))).collect()]


def test_round_exact_matches_python_for_all_prices(spark):
    prices = [
        base * (surge / 10_000)
        for base in (14.0, 16.0, 24.0, 55.0)
        for surge in range(8500, 13_501)
    ]
    assert apply(spark, lambda x: round_exact(x, 2), prices) == [
        round(price, 2) for price in prices
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.integers(0, 4),
    st.lists(st.integers(-(10**9), 10**9)),
    st.lists(st.floats(-1e9, 1e9)),
)
def test_round_exact_matches_python_for_ties_and_arbitrary_floats(
    spark, decimals, integers, floats
):
    values = [(integer + 0.5) / 10**decimals for integer in integers] + floats
    assert apply(spark, lambda x: round_exact(x, decimals), values) == [
        round(value, decimals) for value in values
    ]


def test_round_exact_preserves_null_and_avoids_negative_zero(spark):
    missing, zero = apply(spark, lambda x: round_exact(x, 2), [None, -0.001])
    assert missing is None and math.copysign(1, zero) == 1


def test_clip_and_bucket_index(spark):
    assert apply(spark, lambda x: clip(x, 0.0, 1.0), [-1.0, 0.5, 2.0, None]) == [
        0.0,
        0.5,
        1.0,
        None,
    ]
    assert apply(spark, lambda x: bucket_index(x, [1, 1, 3]), [0.9, 1.0, 2.9, 3.0]) == [
        0,
        2,
        2,
        3,
    ]


def test_surge_is_clipped_and_rounded_before_tier_and_price(spark):
    raw_df = create_local_table(
        spark,
        [[value] for value in (0.5, 1.0999, 1.09996, 1.101, 1.25, 2.0)],
        "raw double",
    )
    priced_df = with_price(raw_df.withColumn("base_price", lit(55.0)), col("raw"))
    assert priced_df.select(
        "surge_multiplier", "final_price", price_tier(col("surge_multiplier"))
    ).collect() == [
        (0.85, 46.75, "standard"),
        (1.0999, 60.49, "standard"),
        (1.1, 60.5, "medium"),
        (1.101, 60.55, "medium"),
        (1.25, 68.75, "high"),
        (1.35, 74.25, "high"),
    ]


def test_price_explanation_mentions_only_high_surge_in_peak_hours(spark):
    peak = apply(spark, lambda surge: price_explanation(surge, lit(8)), [1.15, 1.2])
    off_peak = apply(spark, lambda surge: price_explanation(surge, lit(12)), [1.3])
    assert peak + off_peak == [
        "Standard pricing",
        "Peak hour — 19% surge",
        "Standard pricing",
    ]


def test_demand_level_uses_rounded_forecast(spark):
    levels = apply(
        spark, lambda x: demand_level(round_exact(x, 2)), [0.0, 1.494, 1.496, 2.5]
    )
    assert levels == ["low", "low", "medium", "high"]


def test_weeks_begin_on_monday(spark):
    calendar_rows = apply(
        spark,
        lambda ts: struct(*calendar.calendar_columns(ts).values()),
        [at("2024-01-01 09:59"), at("2024-06-02 10:00")],
        "timestamp_ntz",
    )
    assert calendar_rows == [(9, 0, 1, 1, 0), (10, 6, 6, 0, 1)]
    assert apply(spark, text.day_name, [0, 6, 7], "int") == ["Monday", "Sunday", None]


def test_timestamp_arithmetic_ignores_dst_in_session_time_zone(spark):
    def add_hour_and_measure(ts):
        shifted_ts = calendar.add_minutes(ts, lit(60))
        return struct(
            calendar.truncate_to_hour(shifted_ts),
            calendar.seconds_between(ts, shifted_ts),
        )

    timestamps = [
        at("2024-03-10 01:30"),
        at("2024-03-10 02:30"),
        at("2023-11-05 01:30"),
    ]
    assert apply(spark, add_hour_and_measure, timestamps, "timestamp_ntz") == [
        (at("2024-03-10 02:00"), 3600),
        (at("2024-03-10 03:00"), 3600),
        (at("2023-11-05 02:00"), 3600),
    ]


def test_cyclic_and_one_hot_encodings(spark):
    slot_df = create_local_table(
        spark,
        [(12, 0, 3, None)],
        "hour_of_day int, day_of_week int, month int, service string",
    )
    row = slot_df.withColumns(
        cyclic_columns() | one_hot_columns("service", ["a"], "is_")
    ).first()
    assert (row.hour_sin, row.hour_cos, row.dow_sin, row.month_sin, row.month_cos) == (
        0,
        -1,
        0,
        1,
        0,
    )
    assert row.is_a == 0


def test_text_parsing_and_validation(spark):
    names = ["  Ada  B", "Ada B", " ", None]
    assert apply(spark, text.first_word, names, "string") == ["Ada", "Ada", None, None]
    assert apply(spark, text.is_valid_zip, ["01000", "1000", "01000\n"], "string") == [
        True,
        False,
        False,
    ]
    assert apply(
        spark, text.known_sentiment, ["NEUTRAL", "positive ", None], "string"
    ) == ["neutral", None, None]


def test_great_circle_distance(spark):
    distances = apply(
        spark,
        lambda lng: great_circle_km(lit(0.0), lit(0.0), lit(0.0), lng),
        [0.0, 1.0, 180.0],
    )
    assert distances == pytest.approx([0, 111.195, 20015.087], abs=1e-3)
