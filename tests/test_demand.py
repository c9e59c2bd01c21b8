"""Tests for demand model training, evaluation and scoring, and for the per-zip forecast."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from leashline.demand import evaluation, scoring
from leashline.demand.features import FEATURES, DemandHistory
from leashline.demand.model import DemandModel
from leashline.demand.zips import forecast_zip_demand
from leashline.operators.boosting import BoostingSettings
from leashline.sources.formats import create_local_table
from leashline.sql import load_sql
from tests.builders import PEAK_HOURS, make_booking, table
from tests.compare import assert_same_rows, read_published_metrics, query_rows


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.fixture(scope="module")
def history(sample):
    return DemandHistory.of(sample["bookings"])


@pytest.fixture(scope="module")
def holdout(history, demand_run):
    return evaluation.predict_holdout(history, demand_run.model).toPandas()


def test_saved_model_beats_mean_baseline_on_holdout(holdout):
    assert (len(holdout), holdout.slot_date.min()) == (2205, date(2024, 8, 7))
    assert holdout.predicted.min() >= 0
    assert rms(holdout.predicted - holdout.actual) < 0.95 * rms(
        holdout.baseline - holdout.actual
    )
    assert holdout.predicted.sum() == pytest.approx(holdout.actual.sum(), rel=0.25)


def test_reported_metrics_match_reloaded_model(demand_run, holdout):
    metrics = demand_run.metrics
    errors = holdout.predicted - holdout.actual
    baseline_errors = holdout.baseline - holdout.actual
    assert metrics[:3] == (8760, 2205, 15)
    assert metrics[3:8] == pytest.approx(
        (
            baseline_errors.abs().mean(),
            rms(baseline_errors),
            errors.abs().mean(),
            rms(errors),
            1 - rms(errors) ** 2 / np.var(holdout.actual),
        )
    )
    assert metrics.rmse_improvement_pct == pytest.approx(
        100 * (1 - metrics.rmse / metrics.baseline_rmse)
    )

    (report,) = read_published_metrics(demand_run.folder)
    assert (report["target"], report["features"], report["train_rows"]) == (
        "booking_count",
        list(FEATURES),
        8760,
    )
    assert report["cv_mae"] == round(metrics.cv_mae, 3)
    assert report["mae_improvement_pct"] == round(metrics.mae_improvement_pct, 1)


def test_cross_validation_uses_time_series_folds(sample, history):
    folds = evaluation.cross_validate(
        history, BoostingSettings(trees=2, depth=2, rate=0.05)
    ).collect()
    folds_sql = f"""SELECT fold, train_rows, test_rows, baseline_mae
                 FROM ({load_sql("time_series_folds")}) WHERE dataset = 'demand'"""
    assert_same_rows([fold[:4] for fold in folds], query_rows(folds_sql, sample.folder))
    fold_maes = [fold.mae for fold in folds]
    assert all(
        (fold.cv_mae, fold.cv_std)
        == pytest.approx((np.mean(fold_maes), np.std(fold_maes)))
        for fold in folds
    )
    assert np.mean(fold_maes) < np.mean([fold.baseline_mae for fold in folds])


def test_backtest_aggregates_first_two_weeks_by_day(history, demand_run, holdout):
    backtest_df = evaluation.compute_daily_backtest(
        evaluation.predict_holdout(history, demand_run.model)
    )
    daily_totals = holdout.groupby("slot_date")[["actual", "predicted"]].sum().head(14)
    expected = [
        (day.Index, day_no, day.actual, day.predicted)
        for day_no, day in enumerate(daily_totals.itertuples(), 1)
    ]
    assert_same_rows(backtest_df.collect(), expected)


def test_prior_has_highest_feature_importance(demand_run):
    ranked = sorted(
        evaluation.rank_feature_importances(demand_run.model).collect(),
        key=lambda row: row.position,
    )
    assert sorted(row.feature for row in ranked) == sorted(FEATURES)
    assert ranked == sorted(ranked, key=lambda row: (-row.importance, row.feature))
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert (ranked[0].feature, ranked[0].is_major, ranked[-1].is_major) == (
        "hist_avg_bookings",
        True,
        False,
    )


def test_scores_valid_requests_once_and_rejects_invalid_requests(
    sample, odd, demand_run, out_dir
):
    scored_rows = scoring.score_demand(
        demand_run.model, odd["demand_requests"], out_dir
    ).collect()
    validation_rows = query_rows(load_sql("validate_demand_requests"), odd.folder)
    assert_same_rows(
        [row[:5] for row in scored_rows], [row[:5] for row in validation_rows if row[5]]
    )
    rejected_df = odd.spark.read.parquet(f"{out_dir}/rejected").select(
        "request_id", "errors"
    )
    assert_same_rows(
        rejected_df.collect(),
        [(row[0], row[6]) for row in validation_rows if not row[5]],
    )

    prior = {
        row[:2]: row[2] for row in query_rows(load_sql("demand_prior"), sample.folder)
    }
    for row in scored_rows:
        predicted = row.predicted_bookings
        assert row.hist_avg_bookings == pytest.approx(
            prior.get((row.hour_of_day, row.day_of_week), 0.85)
        )
        assert 0 <= predicted == round(predicted, 2)
        assert (
            row.demand_level
            == ["low", "medium", "high"][(predicted >= 1.5) + (predicted >= 2.5)]
        )
        assert row.is_peak_hour == (row.hour_of_day in PEAK_HOURS)


def test_fallback_prior_is_configurable(spark, demand_run):
    night_slot_df = create_local_table(
        spark,
        [(3, 0, 4, 2025)],
        "hour_of_day int, day_of_week int, month int, year int",
    )
    assert (
        demand_run.model.forecast(night_slot_df, fallback_prior=0.1)
        .first()
        .hist_avg_bookings
        == 0.1
    )


def test_forecast_many_uses_per_row_prior_or_training_mean(sample, demand_run):
    schema = "hour_of_day int, day_of_week int, month int, year int, hist_avg_bookings double"
    slots_df = create_local_table(
        sample.spark, [(8, 0, 4, 2025, prior) for prior in (0.1, 2.0, None)], schema
    )
    low, imputed, high = sorted(demand_run.model.forecast_many(slots_df).collect())
    training_mean_sql = f"SELECT avg(booking_count) FROM ({load_sql('demand_features')}) WHERE split = 'train'"
    assert_same_rows(
        [[imputed.hist_avg_bookings]], query_rows(training_mean_sql, sample.folder)
    )
    assert low.predicted_bookings < high.predicted_bookings


def test_weekly_forecast_correlates_with_prior_and_normalizes_intensity_by_max(
    demand_run,
):
    week_df = scoring.forecast_week(demand_run.model)
    cells = (
        scoring.compute_forecast_intensity(week_df)
        .join(demand_run.model.prior, ["hour_of_day", "day_of_week"])
        .toPandas()
    )
    assert len(cells) == 105
    assert cells.predicted.corr(cells.hist_avg_bookings) > 0.8
    assert cells.intensity.tolist() == pytest.approx(
        (cells.predicted / cells.predicted.max()).tolist()
    )
    assert cells.band.tolist() == [
        sum(intensity > bound for bound in (0.25, 0.5, 0.75))
        for intensity in cells.intensity
    ]
    assert cells.hour_avg.tolist() == pytest.approx(
        cells.groupby("hour_of_day").predicted.transform("mean").tolist()
    )
    assert week_df.where("day_of_week = 6").first()[:2] == (2025, 4)


def test_training_only_prior_excludes_holdout_dates(spark):
    mondays = [
        "2024-01-01",
        "2024-01-08",
        "2024-01-15",
        "2024-01-15",
        "2024-01-15",
        "2024-01-15",
    ]
    bookings_df = table(
        spark,
        "bookings",
        [make_booking(f"B{n}", f"{day} 08:00") for n, day in enumerate(mondays)],
    )

    def get_monday_8am_prior(**options) -> float:
        return (
            DemandHistory.of(bookings_df, **options)
            .prior.where("hour_of_day = 8 AND day_of_week = 0")
            .first()[2]
        )

    assert (
        get_monday_8am_prior(),
        get_monday_8am_prior(prior_from_training_only=True),
    ) == (2.0, 1.0)


def test_fit_on_single_date_and_load_from_empty_dir_raise(spark, out_dir):
    with pytest.raises(ValueError, match="no rows to train on"):
        DemandModel.fit(
            DemandHistory.of(table(spark, "bookings", [make_booking("B1")]))
        )
    with pytest.raises(FileNotFoundError, match="no finished version"):
        DemandModel.load(spark, out_dir)


def test_zip_forecast_covers_every_test_slot_with_actual_count(tables):
    slots = forecast_zip_demand(tables["bookings"]).collect()
    completed = query_rows(
        """SELECT zip, scheduled_at::DATE, hour(scheduled_at) FROM bookings
           WHERE status = 'completed' AND regexp_full_match(zip, '[0-9]{5}')""",
        tables.folder,
    )
    counts = Counter(completed)
    ordinals = [day.toordinal() for _, day, _ in completed]
    hours = range(6, 21)
    dates = [
        date.fromordinal(ordinal) for ordinal in range(min(ordinals), max(ordinals) + 1)
    ]
    train_dates = dates[: 4 * len(dates) // 5]
    test_dates = dates[4 * len(dates) // 5 :]
    expected = []
    for zip_code in {zip_code for zip_code, _, _ in completed}:
        baseline = np.mean(
            [counts[zip_code, day, hour] for day in train_dates for hour in hours]
        )
        expected += [
            (zip_code, day, hour, counts[zip_code, day, hour], baseline)
            for day in test_dates
            for hour in hours
        ]
    assert_same_rows([slot[:5] for slot in slots], expected)
    assert all(0 <= slot.predicted < np.inf for slot in slots)


def test_zip_forecast_beats_baseline_without_data_leakage(sample):
    bookings_df = sample["bookings"]
    sort_cols = ["zip", "slot_date", "hour_of_day"]
    slots = forecast_zip_demand(bookings_df).orderBy(sort_cols).toPandas()
    assert rms(slots.predicted - slots.actual) < rms(slots.baseline - slots.actual)
    assert slots.predicted.sum() == pytest.approx(slots.actual.sum(), rel=0.15)

    doubled_holdout_df = bookings_df.union(
        bookings_df.where("scheduled_at >= '2024-08-07'")
    )
    assert np.allclose(
        forecast_zip_demand(doubled_holdout_df).orderBy(sort_cols).toPandas().predicted,
        slots.predicted,
        rtol=1e-12,
    )
