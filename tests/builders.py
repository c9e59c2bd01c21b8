"""Test data builders. Each returns a valid row, and tests override only the fields they exercise."""

import csv
import io
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from leashline.demand.model import CV_MODEL_SETTINGS, MODEL_SETTINGS
from leashline.sources.schemas import BOOKING_COLUMNS, SCHEMAS

CATALOG = [
    dict(
        service_type="walk_30",
        base_price=16.0,
        duration_min=30,
        service_label="Half-hour walk",
    ),
    dict(
        service_type="walk_60",
        base_price=24.0,
        duration_min=60,
        service_label="Full-hour walk",
    ),
    dict(
        service_type="drop_in",
        base_price=14.0,
        duration_min=20,
        service_label="Short home visit",
    ),
    dict(
        service_type="overnight",
        base_price=55.0,
        duration_min=720,
        service_label="Night stay",
    ),
]
PEAK_HOURS = (7, 8, 9, 17, 18, 19)

# Small ensembles exercise the same demand model code paths as full ones, but train in a few seconds.
SMALL_MODEL_SETTINGS = {
    "settings": replace(MODEL_SETTINGS, trees=8),
    "fold_settings": replace(CV_MODEL_SETTINGS, trees=3),
}


def at(time: str | datetime) -> datetime:
    return datetime.fromisoformat(time) if isinstance(time, str) else time


def make_booking(
    booking_id: str,
    time: str | datetime = "2024-01-01 08:00",
    service: str = "walk_30",
    **overrides,
):
    start = at(time)
    catalog_entry = next(
        (entry for entry in CATALOG if entry["service_type"] == service), CATALOG[0]
    )
    defaults = dict(
        booking_id=booking_id,
        client_id="C1",
        walker_id="W1",
        pet_id="P1",
        service_type=service,
        scheduled_at=start,
        duration_min=catalog_entry["duration_min"],
        zip="01000",
        lat=36.2,
        lng=-104.3,
        base_price=catalog_entry["base_price"],
        surge_multiplier=1.0,
        final_price=round(
            catalog_entry["base_price"] * (overrides.get("surge_multiplier") or 1.0), 2
        ),
        status="completed",
        hour_of_day=start.hour,
        day_of_week=start.weekday(),
        month=start.month,
        is_peak_hour=int(start.hour in PEAK_HOURS),
        is_weekend=int(start.weekday() >= 5),
    )
    return defaults | overrides


def make_owner(user_id: str, **overrides):
    # The name and address are synthetic test data.
    profile = dict(
        name="Ada Example",
        email="ada@example.com",
        role="client",
        zip="01000",
        lat=36.2,
        lng=-104.3,
    )
    return dict(user_id=user_id, **profile, joined_at=at("2022-01-01")) | overrides


def walker(user_id: str, **overrides):
    return make_owner(user_id, role="walker", rating=4.7, total_walks=0) | overrides


def pet(pet_id: str, owner_id: str, **overrides):
    return (
        dict(
            pet_id=pet_id,
            owner_id=owner_id,
            name="Rex",
            breed="Mutt",
            weight_lb=30,
            energy="low",
        )
        | overrides
    )


def review(review_id: str, time: str | datetime = "2024-01-01 12:00", **overrides):
    foreign_keys = dict(booking_id="B1", client_id="C1", walker_id="W1")
    content = dict(rating=5, body="Lovely walk.", sentiment_label="positive")
    return (
        dict(review_id=review_id, **foreign_keys, **content, posted_at=at(time))
        | overrides
    )


def make_ping(gps_id: str, time: str | datetime = "2024-01-01 08:00", **overrides):
    fix = dict(lat=36.2, lng=-104.3, speed_mph=2.0, heading_deg=90.0)
    return (
        dict(
            gps_id=gps_id,
            booking_id="B1",
            walker_id="W1",
            **fix,
            recorded_at=at(time),
            ping_index=0,
        )
        | overrides
    )


def request(request_id: int, **fields):
    return dict(request_id=request_id, received_at=at("2024-12-27 10:00"), **fields)


def csv_line(row: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Serialize a booking in the nightly feed's CSV format. Any field may be a string, which is written as is."""
    values = [
        row[name].isoformat() if isinstance(row[name], datetime) else row[name]
        for name in BOOKING_COLUMNS
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def make_feed_line(
    line_id: int, content: dict | str, exported_at: str | datetime = "2024-02-01"
):
    text = content if isinstance(content, str) else csv_line(content)
    return dict(line_id=line_id, exported_at=at(exported_at), csv_line=text)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def write_rows(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables to `folder` and return its path. All other tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))
