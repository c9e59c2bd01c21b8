"""Check that hot keys are split across tasks and that broadcasts are guarded by a size check."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    make_dt_interval,
    spark_partition_id,
    when,
)

from leashline.marketplace.assignment import Roster, assign_walkers
from leashline.marketplace.dispatch import group_slots_by_busy_period
from leashline.marketplace.lookup import look_up_bookings
from leashline.marketplace.owners import paginate_pets, collect_pets_per_owner
from leashline.marketplace.reviews import enrich_reviews
from leashline.operators.joins import broadcast_if_small, split_by_bloom_filter
from leashline.operators.ordering import number_rows
from leashline.pricing.features import with_zip_hour_demand
from leashline.sources.schemas import SCHEMAS
from leashline.sources.workspace import materialize
from leashline.streaming.review_match import match_reviews
from leashline.tracking.tracks import summarize_tracks
from tests.builders import make_booking, make_owner, pet, request, review, walker
from tests.compare import assert_matches_sql, physical_plan

NUM_ROWS = 60_000


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    """Lower the size thresholds so that Spark plans these small tables as if they were large."""
    monkeypatch.setattr("leashline.operators.ordering.MIN_INPUT_BYTES_PER_RUN", 1)
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.minPartitionNum": "12",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


def unique():
    return col("id").cast("string")


def skewed_key():
    """Return a key column with one hot value for a third of the rows and unique values for the rest."""
    return when(col("id") % 3 == 0, "0").otherwise(unique())


def many(spark, table_name: str, template: dict, **overrides):
    """Generate `NUM_ROWS` rows from the template, replacing the columns given in `overrides`."""
    values = {column: lit(str(value)) for column, value in template.items()} | overrides
    columns = [
        values.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
        for field in SCHEMAS[table_name]
    ]
    return materialize(spark.range(NUM_ROWS, numPartitions=12).select(*columns))


def assert_hot_key_is_split(df):
    df.collect()
    assert "skew=true" in physical_plan(df), physical_plan(df)


def test_number_rows_splits_duplicate_keys_across_tasks(spark):
    numbered_df = number_rows(
        spark.range(NUM_ROWS, numPartitions=12).select(skewed_key().alias("key")),
        ["key"],
    ).rows
    rows_per_file = numbered_df.groupBy(input_file_name()).count()
    assert rows_per_file.agg(F.max("count")).first()[0] < NUM_ROWS / 10
    assert numbered_df.select("row_index").distinct().count() == NUM_ROWS


def test_zip_hour_demand_splits_hot_key_across_partitions(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    monkeypatch.setattr("leashline.operators.joins.MAX_BROADCAST_GROUPS", 0)
    bookings = many(
        spark, "bookings", make_booking("B1"), booking_id=unique(), zip=skewed_key()
    )
    rows = (
        with_zip_hour_demand(bookings)
        .select("zip_hour_demand", spark_partition_id())
        .collect()
    )
    assert Counter(demand for demand, _ in rows) == {
        NUM_ROWS // 3: NUM_ROWS // 3,
        1: NUM_ROWS - NUM_ROWS // 3,
    }
    assert (
        max(Counter(partition_id for _, partition_id in rows).values()) < NUM_ROWS / 10
    )


def test_assign_walkers_handles_skewed_zip(spark):
    requests = many(
        spark, "booking_requests", request(0), request_id=unique(), client_id=unique()
    )
    owners = many(
        spark, "pet_owners", make_owner("C1"), user_id=unique(), zip=skewed_key()
    )
    walkers = many(spark, "walkers", walker("W1"), user_id=unique(), zip=skewed_key())
    assert_hot_key_is_split(assign_walkers(requests, owners, walkers))


def test_review_joins_handle_skewed_booking_id(spark):
    bookings = many(
        spark, "bookings", make_booking("B1"), booking_id=unique(), pet_id=unique()
    )
    reviews = many(
        spark,
        "reviews",
        review("R1"),
        review_id=unique(),
        booking_id=skewed_key(),
        walker_id=unique(),
    )
    walkers = many(spark, "walkers", walker("W1"), user_id=unique())
    pets = many(spark, "pets", pet("P1", "C1"), pet_id=unique())
    assert_hot_key_is_split(enrich_reviews(reviews, bookings, walkers, pets))
    assert_hot_key_is_split(
        match_reviews(bookings.select("booking_id", "scheduled_at"), reviews)
    )


def test_pet_queries_handle_skewed_owner_id(spark):
    owners = many(spark, "pet_owners", make_owner("C1"), user_id=unique())
    pets = many(spark, "pets", pet("P1", "C1"), pet_id=unique(), owner_id=skewed_key())
    assert_hot_key_is_split(paginate_pets(owners, pets))
    plan = physical_plan(collect_pets_per_owner(owners, pets))
    assert plan.index("Join") < plan.index("partial_collect_list")


def test_review_enrichment_and_booking_lookup_handle_skewed_walker_id(spark):
    bookings = many(
        spark,
        "bookings",
        make_booking("B1"),
        booking_id=unique(),
        pet_id=unique(),
        walker_id=skewed_key(),
    )
    reviews = many(
        spark,
        "reviews",
        review("R1"),
        review_id=unique(),
        booking_id=unique(),
        walker_id=skewed_key(),
    )
    walkers = many(spark, "walkers", walker("W1"), user_id=unique())
    pets = many(spark, "pets", pet("P1", "C1"), pet_id=unique())
    assert_hot_key_is_split(enrich_reviews(reviews, bookings, walkers, pets))
    assert "row_number(), 50, Partial" in physical_plan(
        look_up_bookings(bookings, walkers, bookings)
    )


def test_hot_zip_with_second_precision_requests_is_split_across_partitions(spark):
    offset = make_dt_interval(
        days=(col("id") % 50).cast("int"), secs=col("id") * 7 % 40_000
    )
    start = lit("2025-01-01 06:00").cast("timestamp_ntz") + offset
    time_columns = [
        start.alias("scheduled_at"),
        (start + make_dt_interval(mins=lit(30))).alias("ends_at"),
    ]
    requests = spark.range(NUM_ROWS).select(lit("0").alias("zip"), *time_columns)
    roster = Roster.of(
        many(spark, "walkers", walker("W1"), user_id=unique(), zip=skewed_key())
    )
    slots = group_slots_by_busy_period(
        number_rows(requests, requests.columns).rows, roster
    )
    partition_sizes = Counter(
        row[0] for row in slots.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 8


@pytest.mark.parametrize("piece_pings", [1, 7])
def test_track_summary_is_unchanged_when_dense_hours_are_chunked(odd, piece_pings):
    assert_matches_sql(
        summarize_tracks(odd["gps_traces"], piece_pings),
        "walk_track_summary",
        odd.folder,
    )


def test_bloom_filter_split_has_no_false_negatives_and_keeps_hot_key_distributed(spark):
    df = spark.range(NUM_ROWS, numPartitions=12).select("id", skewed_key().alias("key"))
    lookup_keys = {
        "id": spark.range(0, NUM_ROWS, 100),
        "key": spark.range(1, 3).select(unique().alias("value")),
    }
    candidates, unmatched = (
        part.select("id", spark_partition_id()).collect()
        for part in split_by_bloom_filter(df, lookup_keys)
    )
    assert {row.id for row in candidates} >= {1, 2, *range(0, NUM_ROWS, 100)}
    assert len(candidates) < NUM_ROWS / 50
    assert sorted(row.id for row in candidates + unmatched) == list(range(NUM_ROWS))
    assert (
        max(Counter(partition_id for _, partition_id in unmatched).values())
        < NUM_ROWS / 10
    )


@pytest.mark.parametrize(("max_rows", "broadcast"), [(100, True), (99, False)])
def test_broadcast_if_small_respects_row_limit(spark, max_rows, broadcast):
    joined_df = spark.range(1000).join(
        broadcast_if_small(spark.range(100), max_rows), "id"
    )
    assert len(joined_df.collect()) == 100
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == broadcast
