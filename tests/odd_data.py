"""A small marketplace dataset of edge cases: nulls, duplicates, hot keys, orphaned foreign keys and hard-to-parse text.

All names, reviews and corrupted feed lines are synthetic test data.
"""

import csv
import random
from datetime import timedelta

from tests.builders import (
    CATALOG,
    at,
    make_booking,
    csv_line,
    make_feed_line,
    make_owner,
    pet,
    make_ping,
    request,
    review,
    walker,
)

ZIPS = [
    "01000",
    "01000",
    "01000",
    "01001",
    "01002",
    "1000",
    "01000\n",
    "٠١٠٠٠",
    "",
    None,
]
SERVICES = ["walk_30", "walk_30", "walk_60", "drop_in", "overnight"]
INVALID_SERVICES = ["WALK_30", "walk_60 ", "", None]
STATUSES = ["completed"] * 12 + [
    "cancelled",
    "no_show",
    "Completed",
    "completed ",
    None,
]
NAMES = [
    "Ada Example",
    " Leading  Spaces",
    "Solo",
    "\tTab Gap",
    "🐕 Émile",
    'Jo "J" O\'Neil',
    "  ",
    "",
    None,
]
TEXTS = [
    'She said "good dog", twice.',
    "Back\\slash, and one at the end \\",
    '\\"',
    "two\nlines",
    "windows\r\nlines",
    "lone\rreturn",
    "  padded\t",
    "# not a comment",
    "null",
    '""',
    "Ça va 🐾",
    "long " * 5000,
    " ",
    "",
    None,
]

# In America/New_York, the first time does not exist (DST gap) and the second is ambiguous (DST overlap).
DST_TRANSITION_TIMES = ["2024-03-10 02:30", "2023-11-05 01:30"]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    bookings = _generate_bookings(rng)
    tables = {
        "bookings": bookings,
        "gps_traces": _generate_pings(rng, bookings),
        "reviews": _generate_reviews(rng, bookings),
        **_generate_requests(rng),
    }
    for rows in tables.values():
        rows += rng.sample(rows, 10) + [rows[0]] * (len(rows) // 2)
        rng.shuffle(rows)
    return (
        tables
        | _generate_accounts(rng)
        | {"booking_feed": _generate_feed(rng, bookings), "service_catalog": CATALOG}
    )


def _generate_bookings(rng: random.Random) -> list[dict]:
    rows = [
        make_booking(f"B{i}", time, surge_multiplier=1.1)
        for i, time in enumerate(DST_TRANSITION_TIMES)
    ]
    for i in range(2, 600):
        day = rng.choice([rng.randrange(460), rng.randrange(460), 200])
        start = at("2023-01-01") + timedelta(
            days=day, hours=rng.randrange(5, 23), minutes=15 * rng.randrange(4)
        )
        row = make_booking(
            f"B{i}",
            start,
            rng.choice([*SERVICES * 4, "bath_visit"]),
            client_id=f"C{rng.choice([1, rng.randrange(40)])}",
            walker_id=rng.choice(
                ["W1", "W1", f"W{rng.randrange(16)}", f"W{rng.randrange(16)}", None]
            ),
            pet_id=rng.choice([f"P{rng.randrange(50)}"] * 5 + [None]),
            zip=rng.choice(ZIPS),
            status=rng.choice(STATUSES),
            surge_multiplier=rng.choice(
                [round(0.8 + start.hour / 50 + rng.random() / 5, 4)] * 9 + [None]
            ),
        )
        edge_case_overrides = [
            {"final_price": None},
            {"final_price": -5.0},
            {"hour_of_day": 24},
            {"day_of_week": 7},
            {"duration_min": rng.choice([-31, 0, 1, 128, 301, 5000])},
        ]
        rows.append(row | rng.choice(edge_case_overrides + [{}] * 25))
    return rows


def _generate_pings(rng: random.Random, bookings: list[dict]) -> list[dict]:
    rows = []
    for booking in [*bookings[:80], make_booking("unknown")]:
        time = booking["scheduled_at"] - timedelta(minutes=40)
        lat = rng.uniform(-0.01, 0.01)
        lng = 0.001
        for index in range(-1, rng.choice([1, 15, 15, 30, 160])):
            time += timedelta(
                seconds=rng.choice([0, 120, 120, 120, 120, 300, 301, 8000])
            )
            lat = lat + rng.uniform(-0.002, 0.002)
            lng = lng + rng.uniform(-0.002, 0.002)
            coords = rng.choice(
                [(lat, lng)] * 12
                + [(None, lng), (lat, None), (0.0, 0.0), (lat + 1, lng)]
            )
            row = make_ping(
                f"G{len(rows)}",
                time,
                booking_id=booking["booking_id"],
                walker_id=booking["walker_id"] or "W99",
            )
            speed = rng.choice([None, 1.5, 3.25])
            ping_index = rng.choice([index] * 30 + [0])
            rows.append(
                row
                | dict(
                    lat=coords[0], lng=coords[1], speed_mph=speed, ping_index=ping_index
                )
            )
    return rows


def _generate_reviews(rng: random.Random, bookings: list[dict]) -> list[dict]:
    rows = []
    for i in range(300):
        booking = rng.choice(
            [
                bookings[0],
                rng.choice(bookings),
                rng.choice(bookings),
                make_booking("unknown"),
            ]
        )
        delay = timedelta(
            seconds=rng.choice([-60, 3599, 3600, 3600, 7261, 72 * 3600, 72 * 3600 + 1])
        )
        rows.append(
            review(
                f"R{i}",
                booking["scheduled_at"] + delay,
                booking_id=booking["booking_id"],
                walker_id=booking["walker_id"],
                rating=rng.choice([None, 0, 1, 2, 3, 4, 5, 5, 10]),
                body=rng.choice(TEXTS),
                sentiment_label=rng.choice(
                    ["positive", "neutral", "negative", "POSITIVE", "meh", None]
                ),
            )
        )
    return rows


def _generate_accounts(rng: random.Random) -> dict[str, list[dict]]:
    def make_profile(index: int) -> dict:
        return dict(name=NAMES[index % len(NAMES)], zip=rng.choice(ZIPS))

    return {
        "pet_owners": [make_owner(f"C{i}", **make_profile(i)) for i in range(30)],
        "walkers": [
            walker(
                f"W{i}",
                **make_profile(i),
                rating=rating,
                total_walks=rng.choice([0, 7, 7, 90]),
            )
            for i, rating in enumerate([None, 4.4, 4.5, 4.8] * 3)
        ],
        "pets": [
            pet(
                f"P{i}",
                f"C{rng.choice([1, rng.randrange(40)])}",
                name=rng.choice(NAMES),
            )
            for i in range(40)
        ],
    }


def _generate_requests(rng: random.Random) -> dict[str, list[dict]]:
    def sample_int_with_edge_cases(low: int, high: int) -> int | None:
        return rng.choice(
            [rng.randint(low, high)] * 12 + [low, high, low - 1, high + 1, None]
        )

    def sample_time_slot() -> dict:
        return dict(
            hour_of_day=sample_int_with_edge_cases(0, 23),
            day_of_week=sample_int_with_edge_cases(0, 6),
            month=sample_int_with_edge_cases(1, 12),
        )

    def sample_service_type() -> str | None:
        return rng.choice(SERVICES * 3 + INVALID_SERVICES)

    def sample_booking_fields() -> dict:
        time = at("2025-01-01") + timedelta(
            minutes=15 * rng.randrange(rng.choice([60, 35_000]))
        )
        return dict(
            client_id=rng.choice([f"C{rng.randrange(33)}"] * 20 + [None]),
            service_type=sample_service_type(),
            scheduled_at=rng.choice([time] * 12 + [None]),
            zip_factor=rng.choice([rng.uniform(0.8, 1.2)] * 5 + [-1.0, 0.0, 3.0, None]),
        )

    return {
        "booking_requests": [request(i, **sample_booking_fields()) for i in range(300)],
        "demand_requests": [
            request(i, **sample_time_slot(), year=rng.choice([2024, -5, None]))
            for i in range(150)
        ],
        "price_requests": [
            request(
                i,
                **sample_time_slot(),
                service_type=sample_service_type(),
                zip_hour_demand=sample_int_with_edge_cases(1, 20),
            )
            for i in range(150)
        ],
    }


def _generate_feed(rng: random.Random, bookings: list[dict]) -> list[dict]:
    valid_line = csv_line(make_booking("B5"))
    lines = [
        "",
        " ",
        "booking_id,client_id",
        "booking_id",
        valid_line + ",",
        valid_line.rsplit(",", 1)[0],
        "," * 18,
    ]
    edge_case_values = {
        "duration_min": ["30min", " 30", "30.0", "99999999999", "+30", ""],
        "final_price": ["$5", "NaN", "Infinity", "1d", "1e999", "-.5", ""],
        "scheduled_at": [
            "2023-02-30T08:00:00",
            "2023-02-01 08:00:00",
            "2023-02-01T24:00:00",
            "2023-2-1T8:00:00",
            "",
        ],
        "status": ['with, "quotes"', " completed", "back\\slash", "two\nlines"],
        "booking_id": ["#7", ""],
    }
    lines += [
        csv_line(make_booking("B6") | {column: value})
        for column, values in edge_case_values.items()
        for value in values
    ]
    for _ in range(150):
        booking = make_booking(
            rng.choice([rng.choice(bookings)["booking_id"], f"N{rng.randrange(12)}"])
        )
        updates = dict(
            scheduled_at=rng.choice(bookings)["scheduled_at"],
            status=rng.choice(STATUSES),
        )
        price_update = dict(final_price=rng.choice([None, 0.1, 19.99, -3.0]))
        lines.append(
            csv_line(
                booking | updates | price_update,
                rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            )
        )
    rng.shuffle(lines)
    return [
        make_feed_line(i, line, f"2024-05-0{rng.randint(1, 3)}")
        for i, line in enumerate(lines)
    ]
