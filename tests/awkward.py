"""Edge-case input tables. All names and malformed values are synthetic test data."""

import json
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import numpy as np

from nightbook import schemas
from nightbook.functions.lstm import Lstm
from tests.support import make_reservation, write_parquet

BAD_DATES = [
    None,
    "",
    "   ",
    "2020-03",
    "2020-3-1",
    "2020-02-30",
    "0000-01-01",
    "17/08/2019",
    "2020-03-01T10:00:00",
    "2020-03-01 24:00:00",
    "2020-03-01 10:00:60",
    "2020-03-01 10:00",
    "2020-03-01 10:00:00.5",
    "2020-03-01\n",
    "\t2020-03-01",
    "today",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "á",
    "NULL",
    'say "hi", ok\\',
    "two\nlines",
    "😀",
    "￮",
]
COUNTS = [None, -1, 0, 0, 1, 1, 2, 2, 2, 2, 3, 4, 96]
AMOUNTS = [
    None,
    "-80.10",
    "0.00",
    "0.10",
    "0.30",
    "999.50",
    "1050.00",
    "1250.00",
    "98765432.10",
]

CHANNELS = [
    (1, "WEB", "PORTAL PROPIO"),
    (2, "", "MAYORISTA"),
    (3, None, "MAYORISTA "),
    (4, "W2", "PORTAL PROPIO"),
    (5, "TMP", None),
    (6, " x ", 'CLUB "Ñ", with\r\nbreaks\\'),
    (7, "NULL", "😀"),
    (8, "#", "￮"),
]
STATUSES = [
    (1, "VG", "RESERVACION VIGENTE"),
    (2, "CX", "RESERVACION CANCELADA"),
    (2, "CX", "RESERVACION CANCELADA"),
    (3, "CX", "Reservacion cancelada"),
    (4, "TM", None),
    (9, "FI", "ESTANCIA CONCLUIDA"),
    (None, "??", "RESERVACION CANCELADA"),
]
ROOM_TYPES = [
    *[(number, f"R{number}", f"ROOM {number}", 2, "BASICA") for number in range(1, 24)],
    (1, "R1B", "ROOM 1, RENOVADA", None, None),
    (24, "R24", None, 4, "ALTA"),
    (None, "PEND", "POR ASIGNAR", None, ""),
]

# Property ID -> (first arrival date, arrival window in days, reservation count).
HOTELS = {
    1: (date(2019, 1, 20), 760, 500),
    2: (date(2020, 2, 20), 80, 150),
    3: (date(2020, 6, 1), 40, 40),
    4: (date(2019, 6, 1), 60, 8),
    5: (date(2019, 10, 10), 3, 5),
    6: (date(2021, 3, 1), 20, 5),
    2**40: (date(2020, 3, 25), 14, 12),
}


def generate_mutations(text: str, fragments: Sequence[str], count: int) -> list[str]:
    """Return copies of ``text`` with a few random spans deleted or replaced with ``fragments``."""
    rng, mutations = random.Random(5), []
    for _ in range(count):
        mutated = text
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(mutated))
            mutated = (
                mutated[:pos]
                + rng.choice(["", *fragments])
                + mutated[pos + rng.randint(0, 2) :]
            )
        mutations.append(mutated)
    return mutations


def _random_date_string(rng: random.Random, day: date) -> str | None:
    if rng.random() < 0.06:
        return rng.choice(BAD_DATES)
    return rng.choice(["{}"] * 6 + ["  {} ", "{} 15:00:00", "{} 02:30:00"]).format(day)


def _random_reservation(
    rng: random.Random, property_id: int, arrival: date
) -> dict[str, Any]:
    departure = arrival + timedelta(
        days=rng.choice([-2, 0, 0, 1, 1, 2, 3, 4, 7, 10, 11])
    )
    amounts = {name: rng.choice(AMOUNTS) for name in ("amount", "alt_amount")}
    return {
        **{name: rng.choice(COUNTS) for name in schemas.RAW_MEASURES},
        **{name: text and Decimal(text) for name, text in amounts.items()},
        **{name: _random_date_string(rng, arrival) for name in schemas.DATE_COLUMNS},
        **{name: rng.choice(EDGE_CASE_STRINGS) for name in schemas.TEXT_COLUMNS},
        "booking_id": rng.choice([None, 2**62, *[rng.randrange(400)] * 20]),
        "property_id": property_id,
        "booked_on": _random_date_string(
            rng, arrival - timedelta(days=rng.randrange(60))
        ),
        "departure": _random_date_string(rng, departure),
        "changed_at": rng.choice([None, "soon", "2021-01-15", "2021-02-01 08:00:00"]),
        "room_type_id": rng.choice([None, 900, *range(1, 25)]),
        "channel_id": rng.choice([None, 99, 1, 1, 1, 2, 2, *range(1, 9)]),
        "status_id": rng.choice([None, 55, 1, 2, 3, 4, 9, 9, 9]),
        "country_id": rng.choice([None, 0, 38, 157, 157, 7]),
        "agency_id": rng.randrange(60),
        "alt_rooms": 1,
        "alt_nights": None,
    }


def reservations() -> list[dict[str, Any]]:
    rng = random.Random(7)
    rows = [
        _random_reservation(
            rng, property_id, first_arrival + timedelta(days=rng.randrange(n_days))
        )
        for property_id, (first_arrival, n_days, count) in HOTELS.items()
        for _ in range(count)
    ]
    return [
        *rows,
        *rng.sample(rows, 20) * 2,
        make_reservation(property_id=7, arrival="2015-01-01", departure="2019-04-01"),
        make_reservation(
            property_id=8, departure="2020-04-20", adults=None, alt_adults=None
        ),
        make_reservation(property_id=9, departure="2020-03-16"),
        make_reservation(property_id=10, departure="2020-03-18"),
        make_reservation(
            property_id=11, departure="2020-03-19", rooms=0, amount=Decimal("999.50")
        ),
        make_reservation(
            property_id=12,
            arrival="2020-04-05 02:30:00",
            departure="2020-04-06 02:45:00",
        ),
    ]


def make_extract_line(**overrides: Any) -> str:
    """Build a valid extract line, replacing the raw text of any fields in ``overrides``."""
    values = (
        make_reservation(guest_name="Ana", changed_at="2021-02-01 08:00:00") | overrides
    )
    return ",".join(str(values.get(name, "")) for name in schemas.EXTRACT_RECORD.names)


def extract_lines() -> list[tuple]:
    rng = random.Random(11)
    change_lines = [
        make_extract_line(
            booking_id=rng.choice(["", "NULL", *[rng.randrange(500)] * 20]),
            property_id=rng.choice([1, 1, 2, "3.0", 77]),
            arrival=f"2020-03-{rng.randrange(1, 20):02}",
            departure=f"2020-03-{rng.randrange(10, 30):02}",
            adults=rng.choice(["NaN", "0", "2.0", "-1", '"3"']),
            guest_name=rng.choice(
                ['"Paz, Ana"', '"Ana ""A"""', ' Ana "A ', '""', "Ñu\\"]
            ),
            changed_at=rng.choice(
                ["", "2021-01-15", "2021-02-01 08:00:00", "2021-02-02"]
            ),
        )
        for _ in range(200)
    ]
    malformed_lines = [
        None,
        "",
        " ",
        make_extract_line()[:30],
        make_extract_line() + ",extra",
        make_extract_line(guest_name='"Ana'),
        make_extract_line(property_id="NULL"),
        make_extract_line(adults="dos"),
        make_extract_line(adults=" 2"),
        make_extract_line(rooms="1.5"),
        make_extract_line(booking_id=2**63),
        make_extract_line(amount="1.005"),
        make_extract_line(amount="1" * 17),
    ]
    header = ",".join(schemas.EXTRACT_RECORD.names)
    files = {
        "a.csv": [header, *change_lines[:120]],
        "b.csv": [header, *malformed_lines, *change_lines[100:]],
    }
    lines = [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, start=1)]


def scoring_requests() -> list[tuple]:
    sequences = np.random.default_rng(3).uniform(-0.5, 1.5, (12, 15, 10)).tolist()
    valid = [json.dumps({"data": [sequence]}) for sequence in sequences]
    invalid = [
        None,
        "",
        valid[0][:-1],
        '{"data": []}',
        json.dumps({"data": sequences[:2]}),
    ]
    rows = [
        (n, datetime(2021, 1, 1 + n), 1, body) for n, body in enumerate(valid + invalid)
    ]
    return rows + rows[::5]


def model_versions() -> list[dict[str, Any]]:
    return [
        {
            "model_version": version,
            "saved_at": datetime(2020, 12, 20 - version),
            **Lstm.random(10, 60, np.random.default_rng(version)).to_row(),
            "output_bias": version / 50,
        }
        for version in (9, 10, 2)
    ]


def write_tables(data_dir: Path, with_rows: bool = True) -> str:
    """Write all input tables. If ``with_rows`` is false, populate only dimensions and models."""
    tables = {
        "reservations": (reservations() if with_rows else [], schemas.RESERVATIONS),
        "extract_lines": (extract_lines() if with_rows else [], schemas.EXTRACT_LINES),
        "scoring_requests": (
            scoring_requests() if with_rows else [],
            schemas.SCORING_REQUESTS,
        ),
        "channels": (CHANNELS, schemas.CHANNELS),
        "statuses": (STATUSES, schemas.STATUSES),
        "room_types": (ROOM_TYPES, schemas.ROOM_TYPES),
        "model_versions": (model_versions(), schemas.MODEL_VERSIONS),
    }
    for name, (rows, schema) in tables.items():
        for part in range(3):
            write_parquet(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
                rows[part::3],
                schema,
            )
    return str(data_dir)
