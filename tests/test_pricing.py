"""Surge model tests that have no SQL equivalent: artifacts, inspection sampling and challenger models."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, raise_error, when, xxhash64

from leashline.pricing import evaluation, experiments, scoring
from leashline.pricing.features import FEATURES, LABEL, PricingHistory
from leashline.pricing.model import SurgeModel
from leashline.pricing.training import train_surge_model
from leashline.sources.formats import create_local_table
from leashline.sql import load_sql
from tests.builders import make_booking, table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    read_published_metrics,
    query_rows,
)

HOLDOUT_SQL = f"{load_sql('holdout_fit')} SELECT row_index, booking_id, surge_multiplier, predicted FROM predictions"


@pytest.fixture(scope="module")
def history(sample):
    return PricingHistory.of(sample["bookings"], exact_positions=True)


def test_artifacts_contain_prior_and_rounded_metrics(sample, surge_run):
    assert_matches_sql(surge_run.model.prior, "surge_prior", sample.folder)
    (report,) = read_published_metrics(surge_run.folder)
    assert (report["target"], report["features"], report["n_features"]) == (
        "surge_multiplier",
        list(FEATURES),
        17,
    )
    assert report["prior_from_training_only"] is False
    assert report["mae"] == round(surge_run.metrics.mae, 4)
    assert report["revenue_lift_pct"] == round(surge_run.metrics.revenue_lift_pct, 1)


def test_retraining_replaces_artifacts_without_breaking_loaded_model(
    spark, odd, out_dir
):
    def train(surge: float):
        rows = [make_booking(f"B{i}", surge_multiplier=surge) for i in range(5)]
        return train_surge_model(table(spark, "bookings", rows), out_dir).first()

    def get_distinct_surges(model: SurgeModel) -> set[float]:
        return {
            row.surge
            for row in scoring.price_schedule(model, odd["service_catalog"]).collect()
        }

    train(1.1)
    previous_model = SurgeModel.load(spark, out_dir)
    metrics = train(1.3)
    assert (
        get_distinct_surges(previous_model),
        get_distinct_surges(SurgeModel.load(spark, out_dir)),
    ) == ({1.1}, {1.3})
    assert (metrics.mae, metrics.r2, metrics.mae_improvement_pct, metrics.cv_mae) == (
        0,
        None,
        None,
        None,
    )
    assert [
        report["revenue_lift_pct"] for report in read_published_metrics(out_dir)
    ] == [30.0]


def test_failed_save_preserves_previous_model(spark, surge_run, demand_run, tmp_path):
    for name, model in {"surge": surge_run.model, "demand": demand_run.model}.items():
        folder = str(tmp_path / name)
        model.save(folder)
        with pytest.raises(Exception, match="disk full"):
            model.save(
                folder,
                spark.range(1).select(
                    raise_error("disk full").cast("int").alias("mae")
                ),
            )
        assert_same_rows(
            type(model).load(spark, folder).prior.collect(), model.prior.collect()
        )


def test_scaling_and_fit_match_numpy_for_near_constant_surge(sample):
    is_raised = (col("is_peak_hour") == 1) & (pmod(xxhash64("booking_id"), 1000) < 3)
    history = PricingHistory.of(
        sample["bookings"].withColumn(LABEL, when(is_raised, 1.1801).otherwise(1.18))
    )
    ridge = SurgeModel.fit(history).ridge
    train_pdf = history.with_features(history.train_rows()).toPandas()
    features = train_pdf[list(FEATURES)].to_numpy(float)
    label = train_pdf[LABEL].to_numpy()
    z_scores = (features - features.mean(axis=0)) / features.std(axis=0)
    expected = np.linalg.solve(
        z_scores.T @ z_scores + np.eye(len(FEATURES)),
        z_scores.T @ (label - label.mean()),
    )
    assert ridge.scales == pytest.approx(features.std(axis=0), rel=1e-9, abs=0)
    assert ridge.coefficients == pytest.approx(expected, rel=1e-6, abs=1e-15)


def test_holdout_predictions_match_sql_and_sample_is_deterministic(tables):
    history = PricingHistory.of(tables["bookings"], exact_positions=True)
    predictions = evaluation.holdout_predictions(history, SurgeModel.fit(history))
    projected_df = predictions.select("row_index", "booking_id", "actual", "predicted")
    rows = sorted(evaluation.with_inspection_sample(projected_df).collect())
    assert_same_rows([row[:4] for row in rows], query_rows(HOLDOUT_SQL, tables.folder))

    sample_flags = [row.in_sample for row in rows]
    assert sum(sample_flags) == min(200, len(rows))
    assert sum(sample_flags[: len(rows) // 2]) == pytest.approx(
        sum(sample_flags) / 2, abs=30
    )
    assert (
        sorted(evaluation.with_inspection_sample(projected_df.repartition(5)).collect())
        == rows
    )


def test_invalid_requests_are_rejected_with_errors(odd, surge_run, out_dir):
    scoring.score_price(
        surge_run.model, odd["price_requests"], odd["service_catalog"], out_dir
    )
    invalid_sql = f"SELECT request_id, errors FROM ({load_sql('validate_price_requests')}) WHERE NOT is_valid"
    rejected_df = odd.spark.read.parquet(f"{out_dir}/rejected").select(
        "request_id", "errors"
    )
    assert_same_rows(rejected_df.collect(), query_rows(invalid_sql, odd.folder))


def test_price_uses_caller_supplied_base_price(spark, surge_run):
    schema = "hour_of_day int, day_of_week int, month int, service_type string, zip_hour_demand int, base_price double"
    slots = create_local_table(
        spark, [(8, 0, 4, "walk_30", 1, 19.0), (14, 6, 1, "walk_30", 1, 19.0)], schema
    )
    peak, off_peak = surge_run.model.price(slots).collect()
    assert peak.final_price == round(19.0 * peak.surge_multiplier, 2)
    assert (peak.pricing_tier, off_peak.pricing_tier) == ("high", "standard")


def test_price_uses_caller_supplied_prior(spark, surge_run):
    schema = """hour_of_day int, day_of_week int, month int, service_type string, zip_hour_demand int,
                 base_price double, hist_avg_surge double"""
    slots = create_local_table(
        spark,
        [(12, 0, 4, "walk_30", 1, 16.0, prior) for prior in (1.0, None, 1.2)],
        schema,
    )
    low, missing, high = surge_run.model.price(slots).collect()
    assert missing.hist_avg_surge == surge_run.model.ridge.intercept
    assert low.surge_multiplier < missing.surge_multiplier < high.surge_multiplier


def test_tier_mix_reports_zero_slots_for_unscheduled_service(sample, surge_run):
    catalog = sample["service_catalog"]
    schedule = scoring.price_schedule(
        surge_run.model, catalog.where("service_type <> 'drop_in'")
    )
    assert min(scoring.tier_mix(schedule, catalog).collect()) == (
        "drop_in",
        0,
        0,
        0,
        0,
        0,
        None,
    )


def test_training_only_prior_excludes_holdout_rows(spark):
    rows = [
        make_booking(f"B{i}", surge_multiplier=surge)
        for i, surge in enumerate([1.0] * 4 + [1.25])
    ]
    bookings = table(spark, "bookings", rows)
    assert PricingHistory.of(bookings).prior.first().hist_avg_surge == pytest.approx(
        1.05
    )
    assert (
        PricingHistory.of(bookings, prior_from_training_only=True)
        .prior.first()
        .hist_avg_surge
        == 1.0
    )


def test_boosted_trees_outperform_ridge_on_same_holdout(sample, history, surge_run):
    rows = experiments.compare_with_boosted_trees(history).collect()
    assert_same_rows([row[:4] for row in rows], query_rows(HOLDOUT_SQL, sample.folder))
    boosted_rmse = np.sqrt(
        np.mean([(row.boosted_predicted - row.actual) ** 2 for row in rows])
    )
    assert boosted_rmse < surge_run.metrics.rmse < 0.7 * surge_run.metrics.baseline_rmse


def test_boosted_trees_are_independent_of_partitioning(sample, configure):
    def run_comparison(num_partitions: int):
        configure({"spark.sql.shuffle.partitions": str(num_partitions)})
        return experiments.compare_with_boosted_trees(
            PricingHistory.of(sample["bookings"], exact_positions=True)
        ).collect()

    assert_same_rows(run_comparison(1), run_comparison(8))


def test_adding_predictive_feature_improves_mae(history, surge_run):
    leaked_label = F.round("surge_multiplier", 2)
    comparison_df = experiments.evaluate_added_feature(
        history, "hint", lambda df: df.withColumn("hint", leaked_label)
    )
    current, candidate = sorted(comparison_df.collect())
    assert (current.model, candidate.model) == ("current", "with_hint")
    assert (current.mae, current.r2) == pytest.approx(
        (surge_run.metrics.mae, surge_run.metrics.r2)
    )
    assert current.mae_improvement_pct == 0 and candidate.mae_improvement_pct > 90
