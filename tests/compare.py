"""Helpers for comparing Spark results with reference SQL and inspecting query plans."""

import json
import math
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from leashline.sources.releases import ReleaseStore
from leashline.sources.schemas import SCHEMAS
from leashline.sql import load_sql

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def query_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def read_json_records(folder: str) -> list[dict]:
    """Read the records of a JSON Lines output directory without Spark."""
    return [
        json.loads(line)
        for file in Path(folder).glob("*.json")
        for line in file.read_bytes().splitlines()
    ]


def read_published_metrics(folder: str) -> list[dict]:
    return read_json_records(
        f"{ReleaseStore(SparkSession.active(), folder).current()}/metrics"
    )


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that `result` has the same schema and rows as the named reference query, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(load_sql(query_name))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(
            zip(expected.columns, types)
        ), f"{result.dtypes} != {expected.columns} {types}"
        assert_same_rows(result.collect(), expected.fetchall())


def physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def pushed_filters(result: DataFrame) -> str:
    plan = result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    return " ".join(re.findall(r"PushedFilters: (.*)", plan))


def count_scanned_rows(result: DataFrame) -> int:
    """Run a query and count the rows output by its Parquet scans. Adaptive execution must be off."""
    result.collect()
    leaves = result._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def assert_scalable_plan(result: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    plan = physical_plan(result)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, plan


def assert_same_rows(actual, expected) -> None:
    """Assert that two collections of rows are equal within floating-point tolerance, ignoring order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-10)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]
