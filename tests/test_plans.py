"""Tests for multi-step jobs: their outputs, idempotency and recovery after an interruption."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every

from leashline.catalog import get_all_queries
from leashline.demand.scoring import forecast_week
from leashline.marketplace.assignment import assign_walkers
from leashline.plans import both_models, refresh
from leashline.plans.booking_feed import BookingStore, ingest_feed
from leashline.plans.booking_history import BookingHistory
from leashline.plans.dashboard import refresh_dashboard
from leashline.plans.exploration import explore
from leashline.plans.intake import take_in_requests
from leashline.plans.walker_totals import open_walkers_table, update_walker_totals
from leashline.pricing.features import PricingHistory
from leashline.sources.formats import create_local_table, read_csv
from leashline.sources.tables import Tables
from leashline.sql import load_sql
from tests.builders import (
    CATALOG,
    SMALL_MODEL_SETTINGS,
    at,
    make_booking,
    make_feed_line,
    make_owner,
    request,
    table,
    walker,
    write_tables,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    read_json_records,
    read_published_metrics,
    query_rows,
)


def test_exploration_writes_every_report(odd, out_dir):
    explore(odd, out_dir)
    query_by_report = {
        "value_counts": "value_counts",
        "price_statistics": "describe_price_and_surge",
        "surge_histogram": "surge_histogram",
        "demand_by_hour": "demand_by_hour",
        "demand_by_weekday": "demand_by_weekday",
        "demand_matrix": "demand_matrix",
        "monthly_revenue": "monthly_revenue",
        "surge_by_hour": "surge_by_hour_and_weekday",
        "service_breakdown": "service_breakdown",
        "walker_performance": "walker_performance",
        "correlation_matrix": "correlation_matrix",
        "features": "export_features",
        "headline": "exploration_report",
    }
    assert {
        report_dir.name for report_dir in Path(out_dir).iterdir()
    } == query_by_report.keys()
    for name, query in query_by_report.items():
        report_df = read_csv(
            odd.spark,
            f"{out_dir}/{name}",
            get_all_queries()[query](odd.spark, odd.folder).schema,
        )
        expected = query_rows(load_sql(query), odd.folder)
        expected = [
            row
            for row in expected
            if name != "surge_by_hour" or row[0] == "hour_of_day"
        ]
        assert_same_rows(
            report_df.collect(),
            [[None if value == "" else value for value in row] for row in expected],
        )


def test_ingest_preserves_raw_rejected_lines_and_overwrites_previous_output(
    sample, odd, out_dir
):
    ingest_feed(sample["booking_feed"], out_dir)
    assert_matches_sql(
        ingest_feed(odd["booking_feed"], out_dir), "ingest_booking_csv", odd.folder
    )
    expected_sql = f"""SELECT exported_at, line_id, csv_line, reject_reason
                   FROM ({load_sql("ingest_booking_csv")}) JOIN booking_feed USING (line_id)
                   WHERE reject_reason IS NOT NULL"""
    assert_same_rows(
        odd.spark.read.parquet(f"{out_dir}/rejected").collect(),
        query_rows(expected_sql, odd.folder),
    )


def test_merge_is_idempotent_and_independent_of_batch_order(odd, out_dir):
    store = BookingStore(odd.spark, out_dir)
    feed_df = odd["booking_feed"]
    store.initialize(odd["bookings"])
    for day in (3, 1, 2, 1):
        store.merge(feed_df.where(F.day("exported_at") == day))
    assert_matches_sql(store.read(), "merge_booking_feed", odd.folder)
    rejected_sql = f"SELECT line_id, reject_reason FROM ({load_sql('ingest_booking_csv')}) WHERE reject_reason IS NOT NULL"
    rejected_df = store.rejected.read().select("line_id", "reject_reason")
    assert_same_rows(rejected_df.collect(), query_rows(rejected_sql, odd.folder))


def test_late_arriving_line_turns_no_op_update_into_new_version(spark, out_dir):
    history = BookingHistory(spark, out_dir)

    def merge_and_get_versions(*lines):
        history.merge(table(spark, "booking_feed", list(lines)))
        return sorted(
            history.read()
            .select("version_no", "line_id", "valid_to", "changed_columns")
            .collect()
        )

    history.initialize(table(spark, "bookings", [make_booking("B1")] * 2))
    no_op_line = make_feed_line(1, make_booking("B1"), "2024-03-01")
    assert merge_and_get_versions(no_op_line) == [(1, None, None, None)]
    late_line = make_feed_line(
        3, make_booking("B1", status=None, walker_id="W2"), "2024-02-01"
    )
    changed_cols = "walker_id,status"
    expected = [
        (1, None, at("2024-02-01"), None),
        (2, 3, at("2024-03-01"), changed_cols),
        (3, 1, None, changed_cols),
    ]
    assert merge_and_get_versions(late_line) == expected
    assert (
        merge_and_get_versions(
            late_line,
            no_op_line,
            make_feed_line(2, make_booking("B1", zip="0"), "2024-02-01"),
        )
        == expected
    )


def test_intake_enriches_accepted_requests_with_location_walker_and_price(
    tables, out_dir
):
    outcomes_df = take_in_requests(tables, out_dir)
    validation_sql = """
        SELECT DISTINCT request_id, scheduled_at, zip, lat, lng, duration_min,
               CASE WHEN user_id IS NULL THEN 'unknown_client' WHEN duration_min IS NULL THEN 'unknown_service'
                    WHEN scheduled_at IS NULL THEN 'no_time' END AS reason
        FROM booking_requests LEFT JOIN pet_owners ON client_id = user_id LEFT JOIN service_catalog USING (service_type)
    """
    expected_sql = f"""
        SELECT request_id, reason, zip, lat, lng, duration_min, base_price, surge_multiplier, final_price,
               hour(scheduled_at), isodow(scheduled_at) - 1, month(scheduled_at),
               (hour(scheduled_at) IN (7, 8, 9, 17, 18, 19))::INT, (isodow(scheduled_at) > 5)::INT
        FROM ({validation_sql}) JOIN ({load_sql("rule_price")}) USING (request_id) WHERE reason IS NULL
        UNION ALL BY NAME SELECT request_id, reason FROM ({validation_sql}) WHERE reason IS NOT NULL
    """
    assert_same_rows(
        outcomes_df.drop("walker_id").collect(), query_rows(expected_sql, tables.folder)
    )
    assigned_df = assign_walkers(
        tables["booking_requests"], tables["pet_owners"], tables["walkers"]
    )
    assert (
        outcomes_df.where("reject_reason IS NULL")
        .join(assigned_df, ["request_id", "walker_id"], "left_anti")
        .isEmpty()
    )


def test_intake_rerun_preserves_bookings_and_retries_rejected_requests(
    spark, tmp_path, out_dir
):
    request_fields = dict(
        pet_id="P1", service_type="walk_30", scheduled_at=at("2025-01-02 08:00")
    )
    requests = [
        request(1, client_id="C1", **request_fields),
        request(2, client_id="C2", **request_fields),
    ]

    def run_intake(client_ids: list[str], walker_id: str):
        accounts = dict(
            pet_owners=[make_owner(client_id) for client_id in client_ids],
            walkers=[walker(walker_id)],
        )
        input_dir = write_tables(
            tmp_path / walker_id,
            booking_requests=requests,
            service_catalog=CATALOG,
            **accounts,
        )
        return sorted(
            row[:3]
            for row in take_in_requests(Tables(spark, input_dir), out_dir).collect()
        )

    assert run_intake(["C1"], "W1") == [(1, None, "W1"), (2, "unknown_client", None)]
    assert run_intake(["C1", "C2"], "W2") == [(1, None, "W1"), (2, None, "W2")]


def test_walker_totals_upsert_is_idempotent_and_preserves_other_columns(odd, out_dir):
    update_walker_totals(odd, out_dir)
    walkers_table = open_walkers_table(odd.spark, out_dir)
    first_run_rows = walkers_table.read().collect()
    assert_matches_sql(
        update_walker_totals(odd, out_dir), "walker_totals_upsert", odd.folder
    )
    assert_same_rows(walkers_table.read().collect(), first_run_rows)
    assert_same_rows(
        walkers_table.read().drop("total_walks").collect(),
        odd["walkers"].drop("total_walks").collect(),
    )


def test_quotes_match_demand_forecast_and_model_prices(
    sample, demand_run, surge_run, out_dir
):
    quotes_df = both_models.build_quotes(
        demand_run.model,
        surge_run.model,
        sample["price_requests"],
        sample["service_catalog"],
        out_dir,
    )
    prices_sql = f"""
        WITH asked AS (
            SELECT DISTINCT request_id, hour_of_day, day_of_week, coalesce(service_type, 'walk_30') AS service_type,
                   4 AS month, 2 AS zip_hour_demand
            FROM price_requests WHERE hour_of_day BETWEEN 0 AND 23 AND day_of_week BETWEEN 0 AND 6
        )
        SELECT request_id, hour_of_day, day_of_week, service_type, surge, final_price, pricing_tier
        FROM ({load_sql("model_prices")})
    """
    assert_same_rows(
        quotes_df.drop("predicted_bookings", "demand_level").collect(),
        query_rows(prices_sql, sample.folder),
    )
    joined_df = quotes_df.join(
        forecast_week(demand_run.model), ["hour_of_day", "day_of_week"]
    )
    assert joined_df.agg(every(col("predicted_bookings") == col("predicted"))).first()[
        0
    ]
    rejected_df = sample.spark.read.parquet(f"{out_dir}/rejected").where("errors <> ''")
    assert (
        quotes_df.count() + rejected_df.count()
        == sample["price_requests"].distinct().count()
    )


def test_backtest_scores_bookings_with_point_in_time_priors(
    tables, demand_run, surge_run
):
    demand_model = demand_run.model
    surge_model = surge_run.model
    features_sql = f"""
        SELECT booking_id, b.hour_of_day, b.day_of_week, month, year(scheduled_at), service_type, base_price, 1,
               if(history_rows > 0, hist_avg_surge, NULL),
               (SELECT avg(booking_count) FROM ({load_sql("demand_slots")}) s
                WHERE s.hour_of_day = b.hour_of_day AND isodow(slot_date) - 1 = b.day_of_week
                  AND slot_date < scheduled_at::DATE)
        FROM ({load_sql("point_in_time_surge_prior")}) JOIN (SELECT DISTINCT * FROM bookings) b USING (booking_id)
    """
    schema = """booking_id string, hour_of_day int, day_of_week int, month int, year int, service_type string,
                 base_price double, zip_hour_demand int, hist_avg_surge double, hist_avg_bookings double"""
    expected_df = surge_model.price(
        demand_model.forecast(
            create_local_table(
                tables.spark, query_rows(features_sql, tables.folder), schema
            )
        )
    )
    backtest_df = both_models.backtest_with_point_in_time_priors(
        demand_model, surge_model, tables["bookings"]
    )
    assert_same_rows(
        backtest_df.dropna().collect(),
        expected_df.select(backtest_df.columns).collect(),
    )


def test_forecast_feature_lowers_surge_rmse_on_same_split(
    sample, demand_run, surge_run
):
    comparison_df = both_models.evaluate_forecast_feature(
        PricingHistory.of(sample["bookings"]), demand_run.model
    )
    current, with_forecast = sorted(comparison_df.collect())
    assert current[1:3] == with_forecast[1:3] == surge_run.metrics[:2]
    assert with_forecast.rmse < current.rmse == pytest.approx(surge_run.metrics.rmse)


def test_dashboard_metrics_match_source_feeds(
    sample, odd, demand_run, surge_run, out_dir
):
    refresh_dashboard(odd, demand_run.model, surge_run.model, out_dir, month=1)
    metrics_df = refresh_dashboard(sample, demand_run.model, surge_run.model, out_dir)
    expected_sql = f"""
        WITH schedule AS ({load_sql("price_schedule")})
        SELECT 'kpi', name, value FROM (UNPIVOT ({load_sql("booking_summary")}) ON COLUMNS(*))
        UNION ALL SELECT 'revenue', year_month, revenue FROM ({load_sql("recent_monthly_revenue")})
        UNION ALL SELECT 'walkers', user_id, total_walks FROM walkers
        UNION ALL SELECT 'service_price', service_type, avg(final_price) FROM schedule GROUP BY service_type
        UNION ALL SELECT 'surge', hour_of_day || ':00', surge FROM schedule
                  WHERE day_of_week = 0 AND service_type = 'walk_30'
    """
    heatmap = read_json_records(f"{out_dir}/heatmap")
    demand_rows = [
        (
            "demand",
            f"{hour}:00",
            None,
            sum(cell["predicted"] for cell in heatmap if cell["hour_of_day"] == hour)
            / 7,
        )
        for hour in range(6, 21)
    ]
    assert_same_rows(
        metrics_df.collect(),
        [(*row, None) for row in query_rows(expected_sql, sample.folder)] + demand_rows,
    )
    assert_same_rows(
        [cell.values() for cell in heatmap], forecast_week(demand_run.model).collect()
    )
    (summary,) = read_json_records(f"{out_dir}/summary")
    assert list(summary["monthly_revenue"]) == [
        f"2024-{month:02}" for month in range(7, 13)
    ]


def test_refresh_resumes_after_stop_and_after_crash(
    sample, demand_run, out_dir, monkeypatch
):
    def run_refresh(**options):
        return refresh.full_refresh(
            sample, out_dir, **SMALL_MODEL_SETTINGS, **options
        ).collect()

    def list_part_files() -> set[Path]:
        return set(Path(out_dir).rglob("part-*"))

    assert [stage.stage for stage in run_refresh(stop_after=2)] == [
        "export_features",
        "pricing_training_run",
    ]
    first_run_files = list_part_files()

    original_write_parquet = refresh.write_parquet

    def fail_after_partial_write(df, path):
        original_write_parquet(df.limit(1), path)
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh, "write_parquet", fail_after_partial_write)
        run_refresh()

    stages = run_refresh()
    row_counts = [
        len(query_rows(load_sql(name), sample.folder))
        for name in ("export_features", "surge_prior")
    ]
    assert [stage.finished_in_run for stage in stages] == [1, 1, 3, 3, 3]
    assert [stage.output_rows for stage in stages] == [*row_counts, 420, 105, 105]
    all_files = list_part_files()
    assert first_run_files < all_files
    assert run_refresh() == stages and list_part_files() == all_files

    read_parquet = sample.spark.read.parquet
    assert_matches_sql(
        read_parquet(f"{out_dir}/price_schedule"), "price_schedule", sample.folder
    )
    assert_same_rows(
        read_parquet(f"{out_dir}/forecast_week").collect(),
        forecast_week(demand_run.model).collect(),
    )
    assert read_published_metrics(f"{out_dir}/demand_model") == read_published_metrics(
        demand_run.folder
    )


def test_refresh_does_not_resume_when_input_files_change(spark, tmp_path, out_dir):
    tables = Tables(spark, write_tables(tmp_path / "in", bookings=[make_booking("B1")]))
    refresh.full_refresh(tables, out_dir, stop_after=1)
    write_tables(tmp_path / "in", bookings=[make_booking("B1"), make_booking("B2")])
    with pytest.raises(ValueError, match="other input files"):
        refresh.full_refresh(tables, out_dir)
