"""Small synthetic source tables with frequent data quality issues and boundary values.

Values are sampled from small pools so that duplicate IDs, tied timestamps and overlapping stays are common.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

PROPERTIES = ["p1", "p1", "p1", "p2", "p10", "P1", "p1 ", "", "é", "p3", "p4", "p5"]
GUESTS = ["g1", "g1", "g1", "G1", "", *(f"g{n}" for n in range(2, 20))]
CHANNELS = [
    "portal",
    "Portal",
    "PORTAL ",
    "agent",
    "direct",
    "all_in",
    "unlisted",
    "ÉTAPE",
    "",
]
STATUSES = [
    "confirmed",
    "Confirmed",
    "COMPLETED",
    "completed",
    "cancelled",
    "pending",
    "Pending",
    "confirmed ",
    "",
]
AMOUNTS = [
    "100.30",
    "99.99",
    "0.00",
    "0.01",
    "-0.01",
    "-100.30",
    "300.00",
    "450.10",
    "30000.00",
    "9999999999.99",
]
CAPTURE_TIMESTAMPS = [
    "2025-01-31 12:00:00",
    "2025-03-09 00:30:00",
    "2025-06-01 00:00:00",
    "2025-12-31 05:15:30.250",
    "2026-03-08 00:00:00",
    "2026-03-20 12:00:00",
    "2026-06-01 00:00:00",
    "2026-07-01 06:00:00",
]
# Calendar and occupancy window boundaries, a leap day, and the capture dates.
BOUNDARY_DATES = [
    "2020-01-01",
    "2024-01-01",
    "2024-02-29",
    "2026-12-31",
    "2029-12-31",
    *(timestamp[:10] for timestamp in CAPTURE_TIMESTAMPS),
]
# IDs that sort differently in UTF-8 and UTF-16, the null sentinel used in keys, and the minimum and maximum dates.
EXTREME_BOOKINGS = [
    {
        "booking_id": "\U0001f600",
        "check_in": "2025-09-01",
        "check_out": "2025-09-03",
        "guest_id": "<null>",
    },
    {"booking_id": "\ufffd", "check_in": "2025-09-02", "check_out": "2025-09-04"},
    {
        "booking_id": "<null>",
        "check_in": "0001-01-01",
        "check_out": "0001-01-05",
        "created_at": "0001-01-01",
    },
    {"booking_id": "x" * 40_000, "check_in": "9999-12-31", "check_out": "0001-01-01"},
]

VALID_CSV_LINE = "b1,p1,g1,portal,confirmed,2026-03-01,2026-03-04,300.00,USD,2026-02-01 00:00:00,2026-03-08 00:30:00"
# Deliberately malformed fields, mixed with unusual but valid ones.
EDGE_CASE_CSV_FIELDS = [
    *[
        "",
        '""',
        '"a,b"',
        '"say ""hi"""',
        '"open',
        'in"side',
        '"a"b',
        " x ",
        "a,b",
        '""""',
        "é🏡",
        '"line\nbreak"',
    ],
    *["2026-02-29", "2024-02-29", "2026-3-01", "0000-01-01", "1500-02-28"],
    *["2026-03-01 ", "2026-03-01\n", '"2026-03-01"'],
    *[
        "2026-03-01 24:00:00",
        "2026-03-01 23:59:60",
        "2026-03-01T10:00:00",
        "2026-03-01 10:00:00.",
        "2026-03-01 10:00",
    ],
    *[
        "2026-03-01 10:00:00.123456",
        "2026-03-01 10:00:00.1234567",
        "2026-03-01 10:00:00.5",
        "2026-04-31 10:00:00",
    ],
    *["1.005", "-1.005", "7", "7.", ".5", "+7", "1e3", "٧"],
    *["9999999999.994", "9999999999.995", "0" * 50 + "1", "9" * 50],
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate edge-case rows for every source table, keyed by table name."""
    rng = Random(seed)
    prior_bookings = [
        _random_booking(rng, f"b{rng.randrange(400)}", datetime(2026, 6, 1))
        for _ in range(200)
    ]
    current_bookings = [
        _mutate_row(rng, row) for row in prior_bookings if rng.random() < 0.9
    ]
    current_bookings += [
        _random_booking(rng, f"b{rng.randrange(600)}", datetime(2026, 6, 2))
        for _ in range(60)
    ]
    guests = [_random_guest(rng) for _ in range(30)]
    current_bookings += [
        {
            **current_bookings[-1],
            "property_id": "p5",
            "status": "confirmed",
            **overrides,
        }
        for overrides in EXTREME_BOOKINGS
    ]
    guests += [
        {"guest_id": "<null>", "country": "se"},
        {"guest_id": None, "country": "no"},
    ]
    return {
        "prior_bookings": _inject_duplicates(rng, prior_bookings),
        "raw_bookings": _inject_duplicates(rng, current_bookings),
        "booking_feed": _inject_duplicates(
            rng, [_random_message(rng, message_id) for message_id in range(250)]
        ),
        "prior_guests": _inject_duplicates(rng, guests[:20]),
        "raw_guests": _inject_duplicates(rng, guests[8:]),
        "property_captures": _inject_duplicates(rng, _random_captures(rng)),
        "booking_export_lines": _make_export_lines(),
        "raw_channels": [
            *[
                ("Portal", "Portal"),
                ("PORTAL", "Old portal"),
                ("agent", None),
                ("agent", None),
                (None, "Lost"),
            ],
            *[
                ("direct", "Own"),
                ("all_in", "Own"),
                ("Étape", "Étape"),
                ("unused", "Unused"),
            ],
        ],
        "channel_fee_rates": [
            *[
                ("portal", "0.1500"),
                ("agent", "0.0850"),
                ("all_in", "1.0000"),
                ("Direct", "0.5000"),
            ],
            *[("unlisted", "0.9950"), ("", "0.0001"), (' a,"b" ', "0.0000")],
        ],
    }


def _inject_nulls(rng: Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.06 else value for name, value in row.items()}


def _inject_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _random_timestamp(
    rng: Random, max_timestamp: datetime, lookback_half_days: int
) -> datetime:
    """Subtract a random multiple of 12 hours, sometimes plus a microsecond, to fall on or just past each threshold."""
    return max_timestamp - timedelta(
        hours=12 * rng.randrange(lookback_half_days), microseconds=rng.choice([0, 0, 1])
    )


def _random_booking(rng: Random, booking_id: str, max_updated_at: datetime) -> dict:
    check_in = date.fromisoformat(rng.choice(BOUNDARY_DATES)) + timedelta(
        days=rng.randint(-3, 2)
    )
    booked_on = check_in - timedelta(days=rng.choice([-1, 0, 6, 7, 30, 89, 90, 180]))
    row = {
        "booking_id": booking_id,
        "property_id": rng.choice([*PROPERTIES, "unknown"]),
        "guest_id": rng.choice(GUESTS),
        "channel": rng.choice(CHANNELS),
        "status": rng.choice(STATUSES),
        "check_in": check_in,
        "check_out": check_in
        + timedelta(days=rng.choice([-2, 0, 1, 1, 2, 2, 3, 3, 7, 7, 45, 400])),
        "gross_amount": rng.choice(AMOUNTS),
        "currency": rng.choice(["usd", "USD", "eur "]),
        "created_at": f"{booked_on} {rng.choice(['00:00', '00:30', '23:59:59.999999'])}",
        "updated_at": _random_timestamp(rng, max_updated_at, 10),
    }
    return _inject_nulls(rng, row)


def _mutate_row(rng: Random, row: dict) -> dict:
    new_values = _random_booking(rng, row["booking_id"], datetime(2026, 6, 2))
    return {
        name: new_values[name] if rng.random() < 0.1 else value
        for name, value in row.items()
    }


def _random_message(rng: Random, message_id: int) -> dict:
    booking = _random_booking(rng, f"b{rng.randrange(40)}", datetime(2026, 6, 2))
    return {
        "message_id": message_id,
        "received_at": _random_timestamp(rng, datetime(2026, 6, 12), 30),
        **booking,
    }


def _random_guest(rng: Random) -> dict:
    row = {
        "guest_id": rng.choice(GUESTS),
        "full_name": rng.choice(
            ["Ana Lund", " ANA LUND", "Åna Lund", "Bo Reyes", "Cy Marsh", "", " "]
        ),
        "email": rng.choice(
            [
                "",
                " ",
                "A@example.com",
                *(f"{name}@example.com " for name in "abcdefghijklmn"),
            ]
        ),
        "country": rng.choice(["se", "SE", "no", "pt", ""]),
        "created_at": "2025-01-01",
    }
    return _inject_nulls(rng, row)


def _random_captures(rng: Random) -> list[dict]:
    def random_attributes() -> dict:
        row = {
            "name": rng.choice(["Pine Cabin", "Pine Cabin ", "Loft 🏡"]),
            "status": rng.choice(["active", "Active", "ACTIVE", "inactive"]),
            "nightly_rate": rng.choice(["100.00", "120.50", "80.00", "0.00"]),
            "city": rng.choice(["Eastwick", "EASTWICK", "Åby"]),
            "bedrooms": rng.choice([0, 2]),
            "created_at": "2024-01-01",
            "updated_at": rng.choice(CAPTURE_TIMESTAMPS),
        }
        return _inject_nulls(rng, row)

    rows = []
    for property_id in [*dict.fromkeys(PROPERTIES), None, "never_booked"]:
        state = random_attributes()
        for captured_at in CAPTURE_TIMESTAMPS:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                state = {
                    name: value if rng.random() < 0.15 else state[name]
                    for name, value in random_attributes().items()
                }
                rows.append(
                    {"property_id": property_id, "captured_at": captured_at, **state}
                )
    return rows


def _make_export_lines() -> list[tuple]:
    valid_fields = VALID_CSV_LINE.split(",")
    edge_case_lines = [
        ",".join([*valid_fields[:index], field, *valid_fields[index + 1 :]])
        for index in (0, 5, 6, 7, 8, 9, 10)
        for field in EDGE_CASE_CSV_FIELDS
    ]
    lines = [
        "header",
        VALID_CSV_LINE,
        VALID_CSV_LINE,
        "",
        "," * 10,
        VALID_CSV_LINE + ",",
        VALID_CSV_LINE[:30],
        *edge_case_lines,
    ]
    return [(index, "export.csv", index + 1, line) for index, line in enumerate(lines)]
