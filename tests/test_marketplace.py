"""Tests for assignment, dispatch and sentiment that check invariants rather than exact outputs."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import rand

from leashline.marketplace.assignment import assign_walkers
from leashline.marketplace.dispatch import dispatch_requests
from leashline.marketplace.lookup import look_up_bookings
from leashline.marketplace.sentiment import SentimentModel, predict_review_sentiment
from leashline.sources.formats import create_local_table
from leashline.sources.tables import Tables
from tests.builders import CATALOG, at, make_owner, request, table, walker, write_tables
from tests.compare import assert_same_rows, pushed_filters, query_rows


def shuffled(rows):
    return rows.repartition(5).sortWithinPartitions(rand(1))


def get_zips_by_user(accounts_df) -> dict:
    return dict(accounts_df.select("user_id", "zip").collect())


def test_assignment_balances_load_within_eligible_pool(tables):
    inputs = [tables[name] for name in ("booking_requests", "pet_owners", "walkers")]
    assignments = assign_walkers(*inputs).collect()
    client_zips = get_zips_by_user(inputs[1])
    walker_zips = get_zips_by_user(inputs[2])
    expected_ids = {
        row.request_id for row in inputs[0].collect() if row.client_id in client_zips
    }
    assert sorted(row.request_id for row in assignments) == sorted(expected_ids)

    loads_by_pool = defaultdict(Counter)
    for row in assignments:
        local_pool = frozenset(
            walker_id
            for walker_id, zip_code in walker_zips.items()
            if zip_code is not None and zip_code == row.zip
        )
        pool = local_pool or frozenset(walker_zips)
        assert (row.zip, row.same_zip, row.pool_size) == (
            client_zips[row.client_id],
            bool(local_pool),
            len(pool),
        )
        assert row.walker_id in pool
        loads_by_pool[pool][row.walker_id] += 1
    for pool, load in loads_by_pool.items():
        mean_load = load.total() / len(pool)
        assert all(
            mean_load / 2 - 15 <= load[walker_id] <= 2 * mean_load + 20
            for walker_id in pool
        )
    assert_same_rows(assign_walkers(*map(shuffled, inputs)).collect(), assignments)


def test_request_is_unassigned_when_there_are_no_walkers(spark):
    requests_df = table(spark, "booking_requests", [request(1, client_id="C1")])
    row = assign_walkers(
        requests_df,
        table(spark, "pet_owners", [make_owner("C1")]),
        table(spark, "walkers", []),
    ).first()
    assert (row.same_zip, row.pool_size, row.walker_id) == (False, 0, None)


def test_lookup_pushes_down_walker_ids_and_matches_full_lookup(sample):
    bookings_df = sample["bookings"]
    walkers_df = sample["walkers"]
    ids = ["W0000001", "W0000002", "W0000001"]
    subset_df = look_up_bookings(bookings_df, walkers_df, ids, "", 7)
    assert "In(user_id" in pushed_filters(
        subset_df
    ) and "In(walker_id" in pushed_filters(subset_df)
    full_df = look_up_bookings(
        bookings_df, walkers_df, walkers_df.selectExpr("user_id AS walker_id"), None, 7
    )
    assert_same_rows(
        subset_df.collect(), [row for row in full_df.collect() if row.walker_id in ids]
    )

    (count_row,) = look_up_bookings(bookings_df, walkers_df, ids[:1], limit=0).collect()
    assert (count_row.position, count_row.matching_bookings) == (
        0,
        bookings_df.where("walker_id = 'W0000001'").count(),
    )
    with pytest.raises(ValueError, match="limit"):
        look_up_bookings(bookings_df, walkers_df, ids, limit=501)


def check_dispatch(tables):
    inputs = [
        tables[name]
        for name in ("booking_requests", "pet_owners", "walkers", "service_catalog")
    ]
    jobs = dispatch_requests(*inputs).collect()
    valid_requests_sql = """
        SELECT DISTINCT request_id, zip, scheduled_at, scheduled_at + to_minutes(duration_min)
        FROM booking_requests JOIN pet_owners ON client_id = user_id JOIN service_catalog USING (service_type)
        WHERE scheduled_at IS NOT NULL
    """
    assert_same_rows(
        [job[:4] for job in jobs], query_rows(valid_requests_sql, tables.folder)
    )

    walker_zips = get_zips_by_user(inputs[2])
    jobs_by_walker = defaultdict(list)
    for job in jobs:
        jobs_by_walker[job.walker_id].append(job)

    def has_overlap(job, walker_id):
        others = (other for other in jobs_by_walker[walker_id] if other != job)
        return any(
            max(job.scheduled_at, other.scheduled_at) < min(job.ends_at, other.ends_at)
            for other in others
        )

    for job in jobs:
        pool = [
            walker_id
            for walker_id, zip_code in walker_zips.items()
            if zip_code is not None and zip_code == job.zip
        ]
        if job.walker_id is None:
            assert all(has_overlap(job, walker_id) for walker_id in pool)
        else:
            assert job.walker_id in pool and not has_overlap(job, job.walker_id)
    assert_same_rows(dispatch_requests(*map(shuffled, inputs)).collect(), jobs)
    return jobs


def test_dispatch_assigns_available_walkers_without_double_booking(tables):
    check_dispatch(tables)


def test_dispatch_handles_zip_over_capacity(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(8)
    catalog = [
        *CATALOG,
        dict(
            service_type="key_drop",
            base_price=1.0,
            duration_min=0,
            service_label="Key drop",
        ),
    ]
    requests = [
        request(
            request_id,
            client_id="C1",
            service_type=rng.choice(catalog)["service_type"],
            scheduled_at=at("2025-01-01")
            + timedelta(minutes=30 * rng.choice([20, rng.randrange(150)])),
        )
        for request_id in range(900)
    ]
    walkers = [walker(f"W{i}") for i in range(25)]
    input_dir = write_tables(
        tmp_path,
        booking_requests=requests,
        pet_owners=[make_owner("C1")],
        walkers=walkers,
        service_catalog=catalog,
    )
    assert {
        job.walker_id is None for job in check_dispatch(Tables(spark, input_dir))
    } == {True, False}


def test_sentiment_scores_only_holdout_and_unlabelled_reviews(tables):
    predictions = predict_review_sentiment(tables["reviews"]).collect()
    expected_sql = """
        SELECT review_id, if(label IS NULL, 'unlabelled', 'test'), label
        FROM (SELECT DISTINCT review_id, posted_at,
                     if(lower(sentiment_label) IN ('positive', 'neutral', 'negative'), lower(sentiment_label), NULL)
                         AS label
              FROM reviews WHERE trim(body, ' ') <> '')
        QUALIFY row_number() OVER (ORDER BY label IS NULL, posted_at, review_id) > 4 * count(label) OVER () // 5
    """
    assert_same_rows(
        [row[:3] for row in predictions], query_rows(expected_sql, tables.folder)
    )
    assert {row.predicted_label for row in predictions} <= {
        "positive",
        "neutral",
        "negative",
    }
    assert all(1 / 3 <= row.confidence <= 1 for row in predictions)


def test_sentiment_meets_accuracy_and_macro_recall_thresholds_on_holdout(sample):
    test_rows = (
        predict_review_sentiment(sample["reviews"]).where("split = 'test'").collect()
    )
    correct_by_label = defaultdict(list)
    for row in test_rows:
        correct_by_label[row.label].append(row.predicted_label == row.label)
    assert len(test_rows) > 1000
    assert sum(map(sum, correct_by_label.values())) / len(test_rows) > 0.92
    assert np.mean([np.mean(correct) for correct in correct_by_label.values()]) > 0.85


def test_sentiment_ignores_case_and_surrounding_spaces_and_handles_missing_class(spark):
    # These reviews are synthetic test data.
    examples = [("was not late", "positive"), ("was late", "negative")] * 3
    model = SentimentModel.fit(
        create_local_table(spark, examples, "body string, label string")
    )
    reviews_df = create_local_table(
        spark, [["not late"], ["  NOT Late "], ["Was late!"], ["🐕"]], "body string"
    )
    lowercase, mixed_case, negative, emoji_only = (
        row[1:] for row in model.predict(reviews_df).collect()
    )
    assert lowercase == mixed_case
    assert (lowercase[0], negative[0], emoji_only[1]) == (
        "positive",
        "negative",
        pytest.approx(0.5),
    )
