"""Check each query that has reference SQL against that SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from leashline.catalog import get_all_queries
from leashline.sources.tables import Tables
from leashline.sql import has_sql
from tests.compare import assert_matches_sql, assert_scalable_plan

QUERIES = {name: query for name, query in get_all_queries().items() if has_sql(name)}

QUERIES_REQUIRING_SURGE_MODEL = {
    "standardized_pricing_features",
    "pricing_training_run",
    "revenue_impact",
    "pricing_coefficients",
    "score_price",
    "price_schedule",
    "tier_mix",
    "price_curve",
    "stream_price_quotes",
}


def check(name: str, tables: Tables) -> None:
    result = QUERIES[name](tables.spark, tables.folder)
    assert_matches_sql(result, name, tables.folder)
    assert_scalable_plan(result)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, sample, odd, empty):
    with ThreadPoolExecutor() as pool:
        sample_future, odd_future, empty_future = (
            pool.submit(check, name, tables) for tables in (sample, odd, empty)
        )
    sample_future.result()
    odd_future.result()
    if name in QUERIES_REQUIRING_SURGE_MODEL:
        with pytest.raises(ValueError, match="no rows to train on"):
            empty_future.result()
    else:
        empty_future.result()
