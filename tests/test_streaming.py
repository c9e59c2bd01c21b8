"""Batch-by-batch tests of the streaming jobs. Each delivery is a separate run that resumes from the checkpoint."""

import uuid
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from leashline.operators.joins import mentioned_in
from leashline.plans.booking_feed import BookingStore
from leashline.sources.keyed_table import KeyedTable
from leashline.streaming.aggregates import slot_counts, walker_ratings
from leashline.streaming.feed_revenue import feed_revenue
from leashline.streaming.quotes import price_quotes
from leashline.streaming.review_match import review_match
from leashline.streaming.runtime import read_stream
from leashline.streaming.sessions import walk_sessions
from tests.builders import (
    at,
    make_booking,
    make_feed_line,
    make_ping,
    request,
    review,
    table,
    write_rows,
)
from tests.compare import count_scanned_rows

STORED_IDS = [f"B{number:05}" for number in range(20_000)]
OLDEST_AND_NEWEST_IDS = [STORED_IDS[0], STORED_IDS[-1]]


@pytest.fixture
def stream(spark, tmp_path, out_dir):
    """Return a factory that binds a streaming job to its input directories.

    The factory returns a function that writes a batch of rows, runs the job and returns the stored result.
    """

    def make_runner(job, *table_names):
        def run_batch(*batches):
            for name, rows in zip(table_names, batches):
                write_rows(tmp_path / name / f"{uuid.uuid4()}.parquet", name, rows)
            streaming_job = job(
                *(read_stream(spark, str(tmp_path), name) for name in table_names),
                out_dir,
            )
            streaming_job.catch_up()
            return sorted(streaming_job.result().collect())

        return run_batch

    return make_runner


@pytest.fixture
def crashing(monkeypatch):
    """Return a function that runs a batch and fails it after the upsert but before the checkpoint commit."""
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(keyed_table, df, version):
        original_upsert(keyed_table, df, version)
        raise OSError("machine lost")

    def run_with_crash(run_batch, *batches):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="machine lost"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            run_batch(*batches)

    return run_with_crash


@pytest.fixture
def decoded(configure, monkeypatch) -> list[int]:
    """Record the number of rows scanned by each lookup in a stored table.

    Small Parquet pages let a small table exercise data skipping as a large one would.
    """
    configure(
        {"spark.sql.adaptive.enabled": "false", "parquet.page.row.count.limit": "100"}
    )
    scanned_counts = []

    def spy_lookup(*args):
        scanned_counts.append(count_scanned_rows(mentioned_in(*args)))
        return mentioned_in(*args)

    for module in (
        "operators.versions",
        "streaming.sessions",
        "streaming.review_match",
    ):
        monkeypatch.setattr(f"leashline.{module}.mentioned_in", spy_lookup)
    return scanned_counts


def test_slot_counts_include_late_bookings_and_drop_duplicates(stream, crashing):
    run_batch = stream(slot_counts, "bookings")
    first_booking = make_booking("B1", "2024-06-01 08:15")
    slot = at("2024-06-01 08:00")
    assert run_batch([first_booking, make_booking("B2", status="cancelled")]) == [
        (slot, 1, 16.0, 1.0)
    ]
    crashing(
        run_batch,
        [first_booking, make_booking("B3", "2024-06-01 08:45", surge_multiplier=1.25)],
    )
    late_booking = make_booking(
        "B4", "2023-01-01 23:00", surge_multiplier=None, final_price=None
    )
    assert run_batch(
        [
            late_booking,
            make_booking("B3", "2024-06-01 08:45", surge_multiplier=1.25),
            make_booking("B5", slot),
        ]
    ) == [
        (at("2023-01-01 23:00"), 1, 0.0, None),
        (slot, 3, 52.0, 3.25 / 3),
    ]


def test_late_review_updates_mean_but_not_latest_rating(stream, spark):
    run_batch = stream(walker_ratings, "reviews")
    latest_review = review("R2", "2024-05-01", rating=5)
    assert run_batch([latest_review]) == [("W1", 1, 5.0, 0, False, at("2024-05-01"), 5)]
    late_batch = [
        latest_review,
        review("R1", "2024-05-01", rating=2),
        review("R3", "2024-06-01", rating=10),
    ]
    assert run_batch(late_batch) == [("W1", 2, 3.5, 1, True, at("2024-05-01"), 5)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_ping_merges_two_sessions(stream, crashing):
    run_batch = stream(walk_sessions, "gps_traces")
    start, middle, end, after_gap = (
        at(f"2024-01-01 08:{time}") for time in ("00:00", "05:00", "10:00", "15:01")
    )
    assert (
        len(
            run_batch(
                [
                    make_ping("G1", start),
                    make_ping("G3", end),
                    make_ping("G4", after_gap, speed_mph=None),
                ]
            )
        )
        == 3
    )
    crashing(run_batch, [make_ping("G2", middle, speed_mph=4.0)])
    duplicates = [make_ping("G1", start), make_ping("G2", middle, speed_mph=4.0)]
    assert run_batch(duplicates) == [
        ("B1", start, end, 3, 4.0),
        ("B1", after_gap, after_gap, 1, None),
    ]


def test_corrected_booking_is_retracted_from_previous_month(
    stream, crashing, spark, out_dir
):
    run_batch = stream(feed_revenue, "booking_feed")
    lines = [
        make_feed_line(1, make_booking("B1", "2024-01-05", final_price=0.1)),
        make_feed_line(2, make_booking("B2", "2024-02-05")),
    ]
    assert run_batch(lines) == [("2024-01", 1, 1, 0, 0.1), ("2024-02", 1, 1, 0, 16.0)]
    correction = make_feed_line(
        3, make_booking("B1", "2024-02-06", status="cancelled"), "2024-03-01"
    )
    # The malformed line is synthetic test data.
    crashing(run_batch, [correction, make_feed_line(4, "B9,cut short")])
    stale_update = make_feed_line(5, make_booking("B1", "2024-01-05"), "2024-02-15")
    assert run_batch([stale_update]) == [("2024-02", 2, 1, 1, 16.0)]
    rejected = KeyedTable(
        spark, f"{out_dir}/rejected", "line_id", "line_id bigint, reject_reason string"
    )
    assert rejected.read().collect() == [(4, "field_count")]


def test_extreme_prices_are_added_and_retracted_without_precision_loss(
    stream, crashing
):
    run_batch = stream(feed_revenue, "booking_feed")
    prices = [0.1, 1e30, 5e-324, 0.0, None]
    assert (
        run_batch(
            [
                make_feed_line(i, make_booking(f"B{i}", final_price=price))
                for i, price in enumerate(prices)
            ]
        )[0].revenue
        == 1e30
    )
    crashing(
        run_batch,
        [make_feed_line(5, make_booking("B1", final_price=-1.7e308), "2024-03-01")],
    )
    assert run_batch([])[0].revenue == -1.7e308
    assert run_batch(
        [make_feed_line(6, make_booking("B1", status="cancelled"), "2024-04-01")]
    ) == [("2024-01", 5, 4, 1, 0.1)]


def test_review_matches_booking_regardless_of_arrival_order(stream, crashing):
    run_batch = stream(review_match, "bookings", "reviews")
    early_review = review("R2", "2024-01-04 08:00", rating=4)
    assert run_batch([make_booking("B2")], [early_review]) == [
        ("B2", 0, None, None, None)
    ]
    crashing(run_batch, [make_booking("B1")], [])
    assert run_batch([], [early_review])[0] == ("B1", 1, "R2", 4, 72 * 60)
    late_reviews = [
        review("R3", "2024-01-01 09:00:59", rating=None),
        review("R4", "2024-01-01 08:59:59"),
    ]
    assert run_batch([make_booking("B1")], late_reviews) == [
        ("B1", 2, "R3", None, 60),
        ("B2", 0, None, None, None),
    ]


def test_price_quotes_deduplicate_retried_requests(stream, sample, surge_run):
    run_batch = stream(
        partial(price_quotes, surge_run.model, sample["service_catalog"]),
        "price_requests",
    )
    valid_request = request(1, hour_of_day=8, day_of_week=0, month=4)
    (quote,) = run_batch([valid_request, valid_request])
    assert (quote.is_valid, quote.pricing_tier) == (True, "high")
    assert run_batch([valid_request, request(2, hour_of_day=2**31 - 1)]) == [
        quote,
        (2, False, None, None, None),
    ]


@pytest.mark.parametrize(
    ("job", "names", "row"),
    [
        (
            feed_revenue,
            ["booking_feed"],
            lambda i, key: make_feed_line(i, make_booking(key)),
        ),
        (review_match, ["bookings", "reviews"], lambda _, key: make_booking(key)),
        (
            walk_sessions,
            ["gps_traces"],
            lambda i, key: make_ping(f"G{i}", booking_id=key),
        ),
    ],
    ids=["feed_revenue", "review_match", "walk_sessions"],
)
def test_batch_lookup_skips_rows_between_oldest_and_newest_id(
    stream, decoded, job, names, row
):
    run_batch = stream(job, *names)
    run_batch([row(i, key) for i, key in enumerate(STORED_IDS)], [])
    run_batch(
        [row(i, key) for i, key in enumerate(OLDEST_AND_NEWEST_IDS, len(STORED_IDS))],
        [],
    )
    assert 100 < decoded[-1] < len(STORED_IDS) / 10


def test_nightly_merge_skips_rows_between_oldest_and_newest_id(spark, decoded, out_dir):
    store = BookingStore(spark, out_dir)
    store.initialize(
        table(spark, "bookings", [make_booking(key) for key in STORED_IDS])
    )
    store.merge(
        table(
            spark,
            "booking_feed",
            [
                make_feed_line(i, make_booking(key))
                for i, key in enumerate(OLDEST_AND_NEWEST_IDS)
            ],
        )
    )
    assert (
        sorted(
            row.booking_id for row in store.read().where("origin = 'updated'").collect()
        )
        == OLDEST_AND_NEWEST_IDS
    )
    assert 100 < decoded[-1] < len(STORED_IDS) / 10


def test_long_running_stream_is_correct_after_compaction(spark, tmp_path, out_dir):
    (tmp_path / "gps_traces").mkdir()
    job = walk_sessions(read_stream(spark, str(tmp_path), "gps_traces"), out_dir)
    times = [
        at("2024-01-01 08:00") + timedelta(minutes=2 * step)
        for step in range(KeyedTable.compact_after + 2)
    ]
    query = job.start(processingTime="0 seconds")
    try:
        for i, time in enumerate(times):
            write_rows(
                tmp_path / "upload.parquet",
                "gps_traces",
                [make_ping("G0", times[0]), make_ping(f"G{i}", time)],
            )
            (tmp_path / "upload.parquet").rename(
                tmp_path / "gps_traces" / f"{i}.parquet"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert any(Path(out_dir).glob("sessions/*-snapshot-*"))
    assert job.result().collect() == [("B1", times[0], times[-1], len(times), 2.0)]
