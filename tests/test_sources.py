import csv
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    format_string,
    lit,
    spark_partition_id,
    year,
)

from leashline.operators.joins import mentioned_in
from leashline.plans.exports import export_dataset
from leashline.session import run_concurrently
from leashline.sources import storage, workspace
from leashline.sources.artifacts import default_model_folder
from leashline.sources.deliveries import split_into_deliveries
from leashline.sources.feed import parse_feed
from leashline.sources.formats import create_local_table
from leashline.sources.keyed_table import KeyedTable
from leashline.sources.releases import ReleaseStore
from leashline.sources.schemas import BOOKING_COLUMNS, MARKETPLACE_TABLES
from leashline.sources.tables import (
    MULTI_LINE_SETTING,
    STANDARD_SERVICES_SETTING,
    Tables,
    read_table,
    write_table,
)
from tests.builders import (
    CATALOG,
    make_booking,
    csv_line,
    make_feed_line,
    make_owner,
    table,
    write_tables,
)
from tests.compare import assert_same_rows, count_scanned_rows


def test_csv_export_round_trips(odd, out_dir):
    export_dataset(odd, out_dir)
    exported = Tables(odd.spark, out_dir)
    for name in MARKETPLACE_TABLES:
        expected = [
            [None if cell == "" else cell for cell in row]
            for row in odd[name].collect()
        ]
        assert_same_rows(exported[name].collect(), expected)


def test_csv_output_is_readable_by_standard_parser(spark, tmp_path):
    rows = [
        make_owner("C1", name='A, "B"\nC'),
        make_owner("C2", joined_at=datetime(2024, 3, 10, 2, 30, 0, 250_000)),
    ]
    write_table(
        table(spark, "pet_owners", rows).coalesce(1), str(tmp_path), "pet_owners"
    )
    (file,) = tmp_path.glob("pet_owners.csv/*.csv")
    with file.open(newline="", encoding="utf-8") as lines:
        first, second = csv.DictReader(lines)
    assert (first["name"], first["zip"], first["joined_at"]) == (
        'A, "B"\nC',
        "01000",
        "2022-01-01T00:00:00",
    )
    assert second["joined_at"] == "2024-03-10T02:30:00.25"


def test_external_csv_is_read_with_declared_schema(spark, tmp_path):
    row = make_owner("C1", name='A, "B"')
    with (tmp_path / "clients.csv").open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, row)
        writer.writeheader()
        writer.writerow(row | {"joined_at": row["joined_at"].isoformat()})
    assert read_table(spark, str(tmp_path), "pet_owners").first().asDict() == row


def test_export_to_input_path_raises_and_leaves_files_intact(odd, tmp_path):
    folder = tmp_path / "a b"
    export_dataset(odd, str(folder))
    original_contents = {
        file: file.read_bytes() for file in folder.rglob("*") if file.is_file()
    }
    (tmp_path / "link").symlink_to(folder)
    for target in (folder, tmp_path / "link"):
        with pytest.raises(FileExistsError, match="holds the input"):
            export_dataset(Tables(odd.spark, str(folder)), str(target))
    with pytest.raises(FileExistsError, match="holds the input"):
        write_table(
            read_table(odd.spark, str(folder), "pets").limit(1), str(folder), "pets"
        )
    assert {
        file: file.read_bytes() for file in folder.rglob("*") if file.is_file()
    } == original_contents


def test_large_csv_is_split_into_partitions_unless_multi_line(
    spark, tmp_path, configure
):
    lines = [
        ",".join(BOOKING_COLUMNS),
        *(csv_line(make_booking(f"B{i}")) for i in range(5_000)),
    ]
    (tmp_path / "bookings.csv").write_text("\n".join(lines))

    def get_row_count_and_is_split():
        bookings = read_table(spark, str(tmp_path), "bookings").select(
            spark_partition_id().alias("task")
        )
        return bookings.agg(count("*"), count_distinct("task") > 5).first()

    configure({"spark.sql.files.maxPartitionBytes": "64k"})
    assert get_row_count_and_is_split() == (5_000, True)
    (tmp_path / "bookings.csv").write_text(
        "\n".join([*lines, csv_line(make_booking("B", status="two\nlines"))])
    )
    configure({MULTI_LINE_SETTING: "reviews,bookings"})
    assert get_row_count_and_is_split() == (5_001, False)


def test_export_preserves_line_breaks_in_any_table(spark, out_dir):
    write_table(
        table(spark, "bookings", [make_booking("B1", status="two\nlines")]),
        out_dir,
        "bookings",
    )
    assert [row.status for row in read_table(spark, out_dir, "bookings").collect()] == [
        "two\nlines"
    ]


def test_catalog_falls_back_to_standard_services_only_when_enabled(
    spark, tmp_path, configure
):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "service_catalog")
    configure({STANDARD_SERVICES_SETTING: "true"})
    services = read_table(spark, str(tmp_path), "service_catalog").collect()
    assert [row[:3] for row in services] == [
        tuple(entry.values())[:3] for entry in CATALOG
    ]
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "mistyped"), "service_catalog")


def test_missing_table_or_mismatched_header_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "pets")
    (tmp_path / "service_catalog.csv").write_text(
        "service_type,duration_min,base_price,service_label\na,30,16,A\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, str(tmp_path), "service_catalog").collect()


def test_writing_empty_table_creates_no_files_but_clears_existing_rows(spark, tmp_path):
    empty_df = table(spark, "pet_owners", [])
    folder = str(tmp_path)
    assert write_table(empty_df, folder, "pet_owners").isEmpty()
    assert not any(tmp_path.iterdir())
    write_table(table(spark, "pet_owners", [make_owner("C1")]), folder, "pet_owners")
    write_table(empty_df, folder, "pet_owners")
    assert read_table(spark, folder, "pet_owners").isEmpty()


@pytest.mark.parametrize("own_file", ["pet_owners.csv", "pet_owners.csv/notes.txt"])
def test_write_does_not_overwrite_unmanaged_files(spark, tmp_path, own_file):
    file = tmp_path / own_file
    file.parent.mkdir(exist_ok=True)
    file.write_text("keep me")
    with pytest.raises(FileExistsError):
        write_table(
            table(spark, "pet_owners", [make_owner("C1")]), str(tmp_path), "pet_owners"
        )
    assert file.read_text() == "keep me"


def test_partitioned_table_reads_same_as_unpartitioned(odd, out_dir):
    bookings_with_year = odd["bookings"].withColumn("year", year("scheduled_at"))
    bookings_with_year.write.parquet(
        f"{out_dir}/bookings.parquet", partitionBy=["year", "month"]
    )
    assert_same_rows(
        read_table(odd.spark, out_dir, "bookings").collect(), odd["bookings"].collect()
    )


def test_parse_feed_assigns_first_matching_reject_reason(spark):
    # These malformed lines are synthetic test data.
    valid_booking = make_booking("B1", status=' with, "quotes" ', walker_id=None)
    expected_reasons = {
        csv_line(valid_booking, csv.QUOTE_ALL): None,
        csv_line(valid_booking | {"duration_min": "30min"}) + ",extra": "field_count",
        csv_line(
            valid_booking | {"duration_min": "30min", "client_id": None}
        ): "bad_value",
        csv_line(valid_booking | {"scheduled_at": "2023-02-29T08:00:00"}): "bad_value",
        csv_line(valid_booking | {"client_id": None}): "missing_value",
        'B1,"cut short': "field_count",
    }
    lines = [
        make_feed_line(i, text)
        for i, text in enumerate([*expected_reasons, "", ",".join(BOOKING_COLUMNS)])
    ]
    parsed = parse_feed(table(spark, "booking_feed", lines)).collect()
    assert {row.csv_line: row.reject_reason for row in parsed} == expected_reasons
    for row in parsed:
        values = {name: row[name] for name in BOOKING_COLUMNS}
        assert values == (
            dict.fromkeys(valid_booking) if row.reject_reason else valid_booking
        )


def test_split_into_deliveries_preserves_rows_and_order(sample):
    feed_df = sample["booking_feed"]
    batches = [
        sample.spark.read.parquet(path).collect()
        for path in split_into_deliveries(feed_df, 3)
    ]
    assert [row for batch in batches for row in batch] == feed_df.collect()
    assert [len(batch) for batch in batches] == pytest.approx(
        [feed_df.count() / 3] * 3, rel=0.1
    )


class TestKeyedTable:
    @pytest.fixture
    def stored(self, spark, out_dir):
        return KeyedTable(
            spark, out_dir, "key", "key string, value int", compact_after=3
        )

    @staticmethod
    def rows(keyed_table, *pairs):
        return create_local_table(keyed_table.spark, pairs, keyed_table.schema)

    def test_upsert_replaces_all_rows_for_matching_keys(self, stored):
        assert not stored.exists() and stored.read().isEmpty()
        stored.replace(self.rows(stored, ("a", 1), ("a", 2), ("b", 3)))
        stored.upsert(self.rows(stored, ("a", 4), ("c", 5)))
        stored.upsert(self.rows(stored, ("c", 6), ("c", None)))
        assert_same_rows(
            stored.read().collect(), [("a", 4), ("b", 3), ("c", 6), ("c", None)]
        )

    def test_replayed_version_is_noop_even_after_compaction(self, stored):
        for version in range(4):
            stored.upsert(
                self.rows(stored, ("a", version), (f"k{version}", 0)), version
            )
            stored.upsert(self.rows(stored, ("a", -1)), version)
        assert len({Path(file).parent for file in stored.read().inputFiles()}) == 2
        assert dict(stored.read().collect()) == {
            "a": 3,
            "k0": 0,
            "k1": 0,
            "k2": 0,
            "k3": 0,
        }
        assert dict(stored.read(before=2).collect()) == {"a": 1, "k0": 0, "k1": 0}

    @staticmethod
    def large(keyed_table):
        key = format_string("B%07d", col("id") * 7_919 % 1_000_000)
        return keyed_table.spark.range(1_000_000).select(
            key.alias("key"), lit(0).alias("value")
        )

    def test_lookup_of_distant_keys_skips_most_of_large_table(self, stored, configure):
        stored.replace(self.large(stored))
        batch = stored.upsert(self.rows(stored, ("B0000005", 1), ("B0999990", 2)))
        configure({"spark.sql.adaptive.enabled": "false"})
        assert_same_rows(
            mentioned_in(stored.read(), batch, "key").collect(), batch.collect()
        )
        for df in (stored.read(), stored.read_with_repeats()):
            assert count_scanned_rows(mentioned_in(df, batch, "key")) < 50_000

    def test_small_upserts_are_compacted_without_rewriting_snapshot(self, stored):
        stored.replace(self.large(stored))
        for version in range(1, 9):
            stored.upsert(
                self.rows(stored, ("B0000005", version), (f"new{version}", version))
            )
        assert len(list(Path(stored.path).glob("*-snapshot-*"))) == 1
        assert len({Path(file).parent for file in stored.read().inputFiles()}) <= 3
        assert dict(stored.read().where("value > 0").collect()) == {"B0000005": 8} | {
            f"new{n}": n for n in range(1, 9)
        }

    def test_writer_cleans_up_only_its_own_old_versions(self, stored):
        KeyedTable(stored.spark, stored.path, stored.key, stored.schema).replace(
            self.rows(stored, ("a", 0))
        )
        (previous_run_dir,) = Path(stored.path).glob("0*")
        for version in range(1, 13):
            stored.replace(self.rows(stored, ("a", version)), version)
        assert (
            previous_run_dir.exists() and len(list(Path(stored.path).glob("0*"))) == 5
        )
        assert stored.read(before=10).collect() == [("a", 9)]

    def test_write_without_commit_marker_is_not_visible(self, stored, monkeypatch):
        stored.replace(self.rows(stored, ("a", 1)))
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(storage, "write_text", lambda *_: 1 / 0)
            stored.upsert(self.rows(stored, ("a", 2)))
        assert stored.read().collect() == [("a", 1)]
        stored.upsert(self.rows(stored, ("a", 3)))
        assert stored.read().collect() == [("a", 3)]


class TestWorkspace:
    def test_materialize_writes_to_checkpoint_dir(self, spark):
        files = workspace.materialize(spark.range(3)).inputFiles()
        assert files and all(
            spark.conf.get("spark.checkpoint.dir") in file for file in files
        )

    def test_temporary_table_is_deleted_on_exit(self, spark):
        with workspace.temporary_table(spark, spark.range(3)) as df:
            assert df.agg(F.sum("id")).first()[0] == 3
            files = df.inputFiles()
        assert not any(storage.exists(spark, file) for file in files)

    def test_job_deletes_intermediates_from_all_its_threads_unless_kept(self, spark):
        def materialize_table():
            return workspace.materialize(spark.range(3))

        existing_df = materialize_table()
        with workspace.releasing_intermediates():
            dfs = [
                existing_df,
                workspace.keep(materialize_table()),
                materialize_table(),
                *run_concurrently(spark, materialize_table, materialize_table),
            ]
            files = [df.inputFiles()[0] for df in dfs]
        assert [storage.exists(spark, file) for file in files] == [
            True,
            True,
            False,
            False,
            False,
        ]

    def test_cluster_requires_checkpoint_dir(self):
        def make_fake_session(master):
            context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
            return SimpleNamespace(conf={}, sparkContext=context)

        assert workspace.shared_folder(make_fake_session("local[2]")).startswith(
            "file:"
        )
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.shared_folder(make_fake_session("yarn"))


def test_release_store_publishes_atomically_and_supports_rollback(spark, out_dir):
    releases = ReleaseStore(spark, out_dir)
    versions = []
    for _ in range(3):
        with releases.publishing() as version:
            assert len(releases.history()) == len(versions)
        versions.append(version)
    with pytest.raises(OSError), releases.publishing():
        raise OSError("disk full")
    for version in reversed(versions[1:]):
        assert releases.current() == version
        releases.roll_back()
    with pytest.raises(FileNotFoundError, match="no earlier version"):
        releases.roll_back()
    assert releases.current() == versions[0]


def test_default_model_folder_changes_when_bookings_change(spark, tmp_path):
    tables = Tables(spark, write_tables(tmp_path, bookings=[make_booking("B1")]))

    def get_model_folder() -> str:
        with default_model_folder(tables, "surge") as folder:
            return folder

    original_folder = get_model_folder()
    assert get_model_folder() == original_folder
    write_tables(tmp_path, bookings=[make_booking("B2")])
    assert get_model_folder() != original_folder
