"""Explicit schemas for all input tables. Avoiding schema inference preserves leading zeros in ZIP codes."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ACCOUNT_FIELDS = dict(
    user_id=TEXT,
    name=TEXT,
    email=TEXT,
    role=TEXT,
    zip=TEXT,
    lat=DOUBLE,
    lng=DOUBLE,
    joined_at=TIME,
)
_REQUEST_FIELDS = dict(request_id=LONG, received_at=TIME)
_SLOT_FIELDS = dict(hour_of_day=INT, day_of_week=INT, month=INT)

SCHEMAS = {
    "bookings": _schema(
        booking_id=TEXT,
        client_id=TEXT,
        walker_id=TEXT,
        pet_id=TEXT,
        service_type=TEXT,
        scheduled_at=TIME,
        duration_min=INT,
        zip=TEXT,
        lat=DOUBLE,
        lng=DOUBLE,
        base_price=DOUBLE,
        surge_multiplier=DOUBLE,
        final_price=DOUBLE,
        status=TEXT,
        **_SLOT_FIELDS,
        is_peak_hour=INT,
        is_weekend=INT,
    ),
    "gps_traces": _schema(
        gps_id=TEXT,
        booking_id=TEXT,
        walker_id=TEXT,
        lat=DOUBLE,
        lng=DOUBLE,
        speed_mph=DOUBLE,
        heading_deg=DOUBLE,
        recorded_at=TIME,
        ping_index=INT,
    ),
    "reviews": _schema(
        review_id=TEXT,
        booking_id=TEXT,
        client_id=TEXT,
        walker_id=TEXT,
        rating=INT,
        body=TEXT,
        sentiment_label=TEXT,
        posted_at=TIME,
    ),
    "pet_owners": _schema(**_ACCOUNT_FIELDS),
    "walkers": _schema(**_ACCOUNT_FIELDS, rating=DOUBLE, total_walks=LONG),
    "pets": _schema(
        pet_id=TEXT,
        owner_id=TEXT,
        name=TEXT,
        breed=TEXT,
        weight_lb=INT,
        energy=TEXT,
        age_years=DOUBLE,
    ),
    "service_catalog": _schema(
        service_type=TEXT, base_price=DOUBLE, duration_min=INT, service_label=TEXT
    ),
    "booking_feed": _schema(line_id=LONG, exported_at=TIME, csv_line=TEXT),
    "booking_requests": _schema(
        **_REQUEST_FIELDS,
        client_id=TEXT,
        pet_id=TEXT,
        service_type=TEXT,
        scheduled_at=TIME,
        zip_factor=DOUBLE,
    ),
    "demand_requests": _schema(**_REQUEST_FIELDS, **_SLOT_FIELDS, year=INT),
    "price_requests": _schema(
        **_REQUEST_FIELDS, **_SLOT_FIELDS, service_type=TEXT, zip_hour_demand=INT
    ),
}

BOOKING_COLUMNS = tuple(SCHEMAS["bookings"].names)

# Core tables of a marketplace dataset; the others are the catalog, a feed and request logs.
MARKETPLACE_TABLES = (
    "bookings",
    "gps_traces",
    "reviews",
    "pet_owners",
    "walkers",
    "pets",
)

# Maps each primary key to the foreign key columns that reference it.
FOREIGN_KEYS = {
    "pet_owners.user_id": ("bookings.client_id", "reviews.client_id", "pets.owner_id"),
    "walkers.user_id": (
        "bookings.walker_id",
        "reviews.walker_id",
        "gps_traces.walker_id",
    ),
    "pets.pet_id": ("bookings.pet_id",),
    "bookings.booking_id": ("reviews.booking_id", "gps_traces.booking_id"),
}
