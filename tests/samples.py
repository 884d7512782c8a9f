"""Small test datasets. All values are synthetic, and many are deliberately malformed."""

import csv
import io
import random
from collections.abc import Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starflow.model.feeds import BOOKINGS, FEEDS, FLIGHTS, Feed
from starflow.model.star import AIRLINE, AIRPORT, DATE, FACT, PASSENGER, ROLES

_LINES_SCHEMA = pa.schema(
    {"line_id": pa.int64(), "file_name": pa.string(), "line_text": pa.string()}
)
_POSITION_FIELDS = {"row_pos": pa.int64(), "delivered_on": pa.date32()}
_SCHEMAS = {
    **{
        f.landed_table: pa.schema(
            _POSITION_FIELDS | dict.fromkeys(f.field_names, pa.string())
        )
        for f in FEEDS
    },
    **{feed.lines_table: _LINES_SCHEMA for feed in FEEDS},
    **{
        m.table: to_arrow_schema(m.schema)
        for m in (AIRLINE, AIRPORT, PASSENGER, DATE, FACT)
    },
    "dim_lookup": pa.schema(
        {"member_key": pa.int64(), "dim_name": pa.string(), "member_value": pa.string()}
    ),
}


def arrow_table(schema: pa.Schema, rows: Sequence[tuple | dict]) -> pa.Table:
    """Build an Arrow table from complete tuples or dicts, with omitted dict keys set to null."""
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_data(data_dir: Path, **tables: Sequence[tuple | dict]) -> str:
    """Write all ten input tables as Parquet, leaving unspecified tables empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in _SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def feed_row(
    row_pos: int, delivered_on: date = date(2024, 3, 11), **fields: str | None
) -> dict:
    return {"row_pos": row_pos, "delivered_on": delivered_on, **fields}


def make_dim_date_rows(start_date: date, num_days: int) -> list[tuple]:
    """Build ``dim_date`` rows for consecutive days, with surrogate keys starting at 1."""
    dates = (start_date + timedelta(days=offset) for offset in range(num_days))
    return [
        (key, d, d.year, d.month, d.day, (d.month + 2) // 3)
        for key, d in enumerate(dates, 1)
    ]


_MISSING_VALUES = [None, "", "NA", "#N/A", "null", " ", " nan "]
_TIMES = [
    *(f"{day}/3/2024 {hour}:30" for day in (9, 10, 11, 17) for hour in (2, 14)),
    "03-10-2024 02:30 am",
    "04-03-2024 12:05 PM",
    "2024-03-17 02:30:59",
]
_EDGE_CASE_TIMES = [
    "\u00a003/11/2024 1:30\t",
    "03/25/2024 10:00",
    "25-03-2024 12:00 AM",
    "31/02/2024 10:00",
    "1/1/2024 24:00",
    "001/3/2024 10:00",
    "01-02-2024 13:00 PM",
    "2024-3-17 02:30:00",
    "10/3/1500 8:00",
]
_EDGE_CASE_NUMBERS = [
    "1e2",
    "\u00a07 ",
    "5.",
    ".5",
    "-0",
    "12F",
    "inf",
    "1e999",
    "1,5",
    "٣",
    "1.005",
]

# Field name -> (typical values, edge-case values).
_FIELD_VALUES = {
    "record_id": (
        [str(n) for n in range(1, 150)],
        ["7.9", "1e1", "R-1", "9007199254740993", "1e30"],
    ),
    "airline_code": (["N1", "n1", "S2", "Z9"], [" N1\u2003", "ß1", "TOOLONG", "a'b"]),
    "airline_name": (
        ["North Air", "Líneas, S.A.", '"Sur" Jet'],
        ["x" * 101, "ß" * 51, "a\\b"],
    ),
    "flight_number": (["N1100", "n1100 ", "S2200"], ["note " * 400]),
    "origin_airport": (["AAA", "BBB", "ccc"], ["\x1fAAA", "ñu", "ßßß"]),
    "destination_airport": (["AAA", "bbb", "DDD"], ["EEE\n", "a b"]),
    "departure_datetime": (_TIMES, _EDGE_CASE_TIMES),
    "arrival_datetime": (_TIMES, _EDGE_CASE_TIMES),
    "duration_min": (["60", "95.5", "400"], _EDGE_CASE_NUMBERS),
    "status": (
        ["ON_TIME", "DELAYED", "CANCELLED", "cancelled", "Boarding"],
        ["\tDelayed", "x" * 21],
    ),
    "delay_min": (["0", "-3", "15", "45.5"], _EDGE_CASE_NUMBERS),
    "aircraft_type": (["K220", "k220", "V510"], ["#1", "a:b"]),
    "cabin_class": (["ECONOMY", "First"], ["first\u3000"]),
    "seat": (["1A", "1a ", "2B", "3C"], ["12345678901"]),
    "passenger_id": (
        ["GROUP"] * 15 + [f"P{n}" for n in range(30)],
        [" group", "p1", "é" * 51],
    ),
    "passenger_gender": (
        ["M", "f", "Masculino", "NoBinario"],
        ["No Binario", " femenino ", "u"],
    ),
    "passenger_age": (["34", "41.9"], ["-1.9", "999", "3000000000", "30s"]),
    "passenger_nationality": (["GT", "gt", "MX"], [" GT", "GUATEMALA"]),
    "booking_datetime": (
        ["1/3/2024 9:00", "03-01-2024 9:00 AM", *_TIMES[:3]],
        _EDGE_CASE_TIMES,
    ),
    "sales_channel": (["WEB", "app", "TELÉFONO"], ["teléfono", "Kiosk"]),
    "payment_method": (["CARD", "CARD; MILES"], ["cash"]),
    "ticket_price": (
        ["77,60", "80.10", "100", "2,455"],
        ["1.234,56", "-5", "0", ",99", "250000.125"],
    ),
    "currency": (["USD", "usd", "EUR"], ["DOLLARS"]),
    "ticket_price_usd_est": (
        ["77.60", "80.10", "100.005"],
        ["-5", "0", "77,60", "1e999"],
    ),
    "bags_total": (["0", "1", "2.7"], ["4000000000", "1+1"]),
    "bags_checked": (["0", "1", "2"], ["2147483647.9", "two"]),
}


def write_edge_case_data(data_dir: Path) -> str:
    """Write up to a few hundred rows per table, with nulls, duplicates, skew and extreme IDs."""
    rng = random.Random(7)
    positions = [
        -(2**62),
        *range(-20, 280),
        *(rng.getrandbits(62) for _ in range(40)),
        2**63 - 1,
    ]
    delivery_dates = [date(2024, 3, 11), date(2024, 3, 18), date(2024, 4, 1)]
    tables = _make_edge_case_warehouse(rng)
    for feed in FEEDS:
        sampled_positions = [position for position in positions if rng.random() > 0.04]
        rows = [
            feed_row(
                position,
                rng.choice(delivery_dates),
                **_make_edge_case_fields(rng, feed),
            )
            for position in sampled_positions
        ]
        tables[feed.landed_table] = rng.sample(rows, len(rows))
    # Include one delivery with no data quality issues.
    tables[FLIGHTS.landed_table].append(
        feed_row(300, date(2024, 4, 8), record_id="300")
    )
    tables[FLIGHTS.lines_table] = _make_edge_case_lines(rng, FLIGHTS, rows_per_file=30)
    tables[BOOKINGS.lines_table] = _make_edge_case_lines(
        rng, BOOKINGS, rows_per_file=27
    )
    return write_data(data_dir, **tables)


def _make_edge_case_fields(rng: random.Random, feed: Feed) -> dict[str, str | None]:
    def sample_value(name: str) -> str | None:
        typical, edge_cases = _FIELD_VALUES[name]
        return rng.choice(
            rng.choices([typical, edge_cases, _MISSING_VALUES], weights=[88, 7, 5])[0]
        )

    return {name: sample_value(name) for name in feed.field_names}


def _make_edge_case_lines(
    rng: random.Random, feed: Feed, rows_per_file: int
) -> list[tuple]:
    def format_line(values: list, quoting: int) -> str:
        buffer = io.StringIO()
        single_line_values = [(value or "").replace("\n", "") for value in values]
        csv.writer(
            buffer, delimiter=feed.separator, quoting=quoting, lineterminator=""
        ).writerow(single_line_values)
        return buffer.getvalue()

    def make_file_lines(
        header: list[str], quoting: int = csv.QUOTE_MINIMAL
    ) -> list[str]:
        rows = [
            list(map(_make_edge_case_fields(rng, feed).get, header))
            for _ in range(rows_per_file)
        ]
        rows += [rows[0], rows[1][:3], [*rows[2], "surplus"], [""] * len(header)]
        return [
            format_line(header, quoting),
            "  ",
            *(format_line(row, quoting) for row in rows),
            "\t",
            "",
        ]

    names = feed.field_names
    bom_file_lines = make_file_lines(names)
    files = {
        "b.csv": ["", "\ufeff" + bom_file_lines[0], *bom_file_lines[1:]],
        "a 1%.csv": make_file_lines(
            [*rng.sample(names, len(names)), "remarks", ""], csv.QUOTE_ALL
        ),
        "007": make_file_lines([*names[:-1], names[0], names[-1].upper()]),
        "header_only.csv": make_file_lines(names)[:1],
        "_blank.csv": ["", " "],
    }
    lines = []
    for name, texts in files.items():
        line_ids = sorted(rng.getrandbits(rng.choice([20, 62])) - 2**19 for _ in texts)
        lines += [
            (line_id, name, text) for line_id, text in zip(line_ids, texts, strict=True)
        ]
    return rng.sample(lines, len(lines))


def _make_edge_case_warehouse(rng: random.Random) -> dict[str, list]:
    lookups = {
        "channel": ["WEB", "App", "web"],
        "payment": ["CARD", "CARD", "x" * 51],
        "status": ["ON_TIME", " Cancelled", "DELAYED"],
        "aircraft": [],
        "cabin": ["ECONOMY", "", "FIRST"],
        "currency": ["USD", "EUR", "GTQ"],
    }
    max_keys = {"date": 70, "passenger": 14, "airline": 6, "airport": 6}
    prices = [None, 0.0, -20.5, 1.005, 80.1, 80.1, 99.99, 123.456, 250000.125]

    def make_fact_row(key: int) -> dict:
        foreign_keys = {
            r.key: rng.randint(0, max_keys.get(r.dimension.name, 4)) or None
            for r in ROLES
        }
        return foreign_keys | {
            "fact_key": key,
            "record_id": rng.choice([None, *range(100, 220, 2)]),
            "flight_number": rng.choice([None, "N1100", "🛫" * 21]),
            "seat": rng.choice([None, "1A", "💺" * 10]),
            "passenger_key": rng.choice(
                [1, foreign_keys["passenger_key"], foreign_keys["passenger_key"]]
            ),
            "delay_min": rng.choice([None, 0.0, -4.0, 0.5, 12.0, 33.25]),
            "ticket_price": (
                None if foreign_keys["currency_key"] == 3 else rng.choice(prices)
            ),
            "price_usd": None if foreign_keys["cabin_key"] == 3 else rng.choice(prices),
            "bags_total": rng.choice([None, 0, 1, 2, 2**31 - 1]),
        }

    facts = [make_fact_row(key) for key in [*range(1, 300), 2**40]]
    passenger_ids = [
        "GROUP",
        "P1",
        " p1",
        "P1",
        "P2",
        "p2",
        "",
        "P5",
        "P6",
        "P7",
        "P8",
        "é" * 51,
    ]
    return {
        "fact_flight": facts + rng.choices(facts, k=20),
        "dim_airline": [
            (1, "N1", "NORTH"),
            (2, "n1", "NORTH"),
            (3, " S2", None),
            (5, "TOOLONG", "Ñ"),
        ],
        "dim_airport": [(1, "AAA"), (2, "BBB"), (3, "BBB"), (4, "ccc"), (5, "ÑU")],
        "dim_passenger": [
            *(
                (
                    key,
                    passenger_id,
                    rng.choice(["M", "F", None, "OTRO"]),
                    34,
                    rng.choice(["GT", "gt", None]),
                )
                for key, passenger_id in enumerate(passenger_ids, 1)
            ),
            (2**35, "UNUSED", None, None, None),
            (2**35 + 1, "unused", None, None, None),
        ],
        "dim_date": [
            *make_dim_date_rows(date(2023, 12, 10), 66),
            (68, *make_dim_date_rows(date(2023, 12, 10), 1)[0][1:]),
        ],
        "dim_lookup": [
            (key, name, value)
            for name, values in lookups.items()
            for key, value in enumerate(values, 1)
        ],
    }
