"""Tests for the jobs that publish versioned outputs: dataset cleaning and surge model promotion."""

from datetime import timedelta
from pathlib import Path

import pytest

from leashline.plans import cleaning, model_release
from leashline.plans.cleaning import read_clean_tables, publish_clean_dataset
from leashline.plans.model_release import release_surge_model
from leashline.pricing.model import SurgeModel
from leashline.sources.releases import ReleaseStore
from leashline.sources.tables import Tables
from leashline.sql import load_sql
from tests.builders import (
    CATALOG,
    at,
    make_booking,
    make_feed_line,
    make_owner,
    pet,
    make_ping,
    review,
    walker,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows, connect


def fail(*_):
    raise OSError("disk full")


def test_cleaning_publishes_or_quarantines_every_id_and_is_idempotent(
    sample, tmp_path, out_dir
):
    publish_clean_dataset(sample, out_dir)
    published = read_clean_tables(sample.spark, out_dir)
    for name, source_df in sample.marketplace().items():
        key = source_df.columns[0]
        quarantined_df = sample.spark.read.parquet(
            f"{published.folder}/quarantine/{name}"
        )
        output_keys = published[name].select(key).union(quarantined_df.select(key))
        assert_same_rows(output_keys.collect(), set(source_df.select(key).collect()))
        assert quarantined_df.drop("broken_references").exceptAll(source_df).isEmpty()
    assert publish_clean_dataset(published, str(tmp_path / "again")).isEmpty()
    with pytest.raises(FileExistsError, match="holds the input"):
        publish_clean_dataset(published, out_dir)


def test_quarantine_cascades_and_failed_run_preserves_previous_version(
    spark, odd, tmp_path, out_dir, monkeypatch
):
    folder = write_tables(
        tmp_path / "in",
        pet_owners=[make_owner("C1", zip="100")],
        walkers=[walker("W1")],
        pets=[pet("P1", "gone")],
        bookings=[
            make_booking("B1", status="Completed "),
            make_booking("B2", pet_id=None),
        ],
        reviews=[review("R1")],
    )
    assert sorted(publish_clean_dataset(Tables(spark, folder), out_dir).collect()) == [
        ("bookings", "B1", "pet_id", "quarantined", "P1", None),
        ("pet_owners", "C1", "zip", "repaired", "100", "00100"),
        ("pets", "P1", "owner_id", "quarantined", "gone", None),
        ("reviews", "R1", "booking_id", "quarantined", "B1", None),
    ]
    monkeypatch.setattr(cleaning, "_log", fail)
    with pytest.raises(OSError):
        publish_clean_dataset(odd, out_dir)
    assert [
        row.booking_id
        for row in read_clean_tables(spark, out_dir)["bookings"].collect()
    ] == ["B2"]


def test_valid_rows_are_published_without_intermediate_materialization(
    spark, tmp_path, out_dir, monkeypatch
):
    valid_pings = [make_ping(f"G{i}") for i in range(1000)]
    folder = write_tables(
        tmp_path / "in",
        pet_owners=[make_owner("C1")],
        walkers=[walker("W1")],
        bookings=[make_booking("B1", pet_id=None)],
        gps_traces=[
            *valid_pings,
            make_ping("G7"),
            make_ping(None),
            make_ping(None),
            make_ping("lost", booking_id="gone"),
        ],
    )
    materialized_counts = []
    original_temporary_table = cleaning.temporary_table

    def spy_temporary_table(session, df):
        materialized_counts.append(df.count())
        return original_temporary_table(session, df)

    monkeypatch.setattr(cleaning, "temporary_table", spy_temporary_table)
    assert_same_rows(
        publish_clean_dataset(Tables(spark, folder), out_dir).collect(),
        [
            ("gps_traces", "G7", "gps_id", "deduplicated", None, None),
            ("gps_traces", None, "gps_id", "deduplicated", None, None),
            ("gps_traces", "lost", "booking_id", "quarantined", "gone", None),
        ],
    )
    published_df = read_clean_tables(spark, out_dir)["gps_traces"]
    assert_same_rows(
        published_df.collect(),
        [tuple(row.values()) for row in [*valid_pings, make_ping(None)]],
    )
    assert max(materialized_counts) == 3


def test_cleaning_is_exact_when_bloom_filter_is_saturated(sample, out_dir, monkeypatch):
    monkeypatch.setattr("leashline.operators.joins.BLOOM_FILTER_WORDS", 1)
    assert_matches_sql(
        publish_clean_dataset(sample, out_dir), "publish_clean_dataset", sample.folder
    )


def test_release_compares_models_trained_on_original_and_merged_bookings(
    sample, out_dir
):
    rows = release_surge_model(sample, out_dir).collect()
    schedule_sql = f"SELECT day_of_week, hour_of_day, service_type, final_price FROM ({load_sql('price_schedule')})"
    with connect(sample.folder) as connection:
        assert_same_rows(
            [row[:4] for row in rows], connection.sql(schedule_sql).fetchall()
        )
        connection.execute(f"CREATE TABLE merged AS {load_sql('merge_booking_feed')}")
        connection.execute("CREATE OR REPLACE VIEW bookings AS FROM merged")
        assert_same_rows(
            [(*row[:3], row.candidate_price) for row in rows],
            connection.sql(schedule_sql).fetchall(),
        )
        expected_metrics = connection.sql(
            f"SELECT test_rows, mae FROM ({load_sql('pricing_training_run')})"
        ).fetchall()
    assert_same_rows(
        {(row.test_rows, row.candidate_mae) for row in rows}, expected_metrics
    )
    for row in rows:
        assert row.promoted == (row.candidate_mae < row.serving_mae)
        assert row.released_price == (
            row.candidate_price if row.promoted else row.serving_price
        )


def test_release_promotes_only_better_model_and_supports_rollback(
    spark, tmp_path, out_dir, monkeypatch
):
    def make_weekly_booking(week: int, surge: float) -> dict:
        return make_booking(
            f"B{week}",
            at("2024-01-01 08:00") + timedelta(weeks=week),
            surge_multiplier=surge,
        )

    def make_corrected_tables(corrected_weeks: int) -> Tables:
        feed = [
            make_feed_line(week, make_weekly_booking(week, 1.25))
            for week in range(corrected_weeks)
        ]
        tables = dict(
            bookings=[make_weekly_booking(week, 1.0) for week in range(10)],
            booking_feed=feed,
            service_catalog=CATALOG,
        )
        return Tables(spark, write_tables(tmp_path / str(corrected_weeks), **tables))

    def run_release(tables: Tables) -> tuple:
        row = (
            release_surge_model(tables, out_dir)
            .where("service_type = 'walk_30'")
            .first()
        )
        return (
            row.promoted,
            row.released_price,
            SurgeModel.load(spark, out_dir).ridge.intercept,
        )

    assert run_release(make_corrected_tables(8)) == (False, 16.0, 1.0)
    fully_corrected = make_corrected_tables(10)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(model_release, "write_parquet", fail)
        run_release(fully_corrected)
    assert SurgeModel.load(spark, out_dir).ridge.intercept == 1.0
    assert run_release(fully_corrected) == (True, 20.0, 1.25)

    versions = set(Path(out_dir, "versions").iterdir())
    monkeypatch.setattr(SurgeModel, "fit", fail)
    assert run_release(fully_corrected) == (True, 20.0, 1.25)
    ReleaseStore(spark, out_dir).roll_back()
    assert run_release(fully_corrected) == (True, 16.0, 1.0)
    assert set(Path(out_dir, "versions").iterdir()) == versions
