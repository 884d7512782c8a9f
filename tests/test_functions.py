"""Tests for scalar parsing and cleaning rules. The malformed inputs are synthetic."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from starflow.functions.free_form import infer_timestamp
from starflow.functions.numbers import parse_decimal_comma, number, whole
from starflow.functions.sums import merge_totals, rounded_total, rounded_mean, total
from starflow.functions.text import (
    MISSING_TOKENS,
    normalize_key,
    if_present,
    literal,
    recode,
    strip,
)
from starflow.functions.times import DAY_FIRST_PATTERNS, DECLARED_PATTERNS, parse_time
from starflow.model.feeds import FIELDS, GENDER_CODES, CleaningRules
from starflow.operators.grouping import aggregate
from starflow.plans.cleaning import timestamps_free_form
from starflow.plans.reports import revenue_by_currency
from starflow.plans.sales import open_bookings_daily
from tests.comparing import create_df, collect_tuples
from tests.samples import make_dim_date_rows, feed_row, write_data


def assert_parses(spark, expression: str, cases: dict) -> None:
    input_df = create_df(spark, "text STRING", [(text,) for text in cases])
    assert dict(collect_tuples(input_df.selectExpr("text", expression))) == cases


def test_strip_removes_the_same_characters_as_python(spark):
    texts = [f"{chr(code)}a b{chr(code)}" for code in range(0x3100)] + [
        "",
        " ",
        "a\t",
        "~x ",
        "é",
    ]
    assert_parses(
        spark, strip("text"), {text: text.strip() for text in texts} | {None: None}
    )


def test_number_accepts_only_whitespace_padding(spark):
    padding_chars = [chr(code) for code in range(0x3100) if not chr(code).isalnum()]
    cases = {
        f"{char}7{char}": 7.0 if char.isspace() else None for char in padding_chars
    }
    assert_parses(spark, number("text"), cases)


def test_normalize_key_trims_and_uppercases(spark):
    cases = {
        " jfk ": "JFK",
        "\tjfk\n": "JFK",
        "teléfono": "TELÉFONO",
        "straße": "STRASSE",
        None: None,
    }
    assert_parses(spark, normalize_key("text"), cases)


def test_missing_tokens_require_exact_match(spark):
    unchanged = {text: text for text in (" NA", "na", "none", " ", "0")}
    assert_parses(
        spark, if_present("text"), dict.fromkeys([*MISSING_TOKENS, None]) | unchanged
    )


def test_missing_tokens_are_configurable(spark):
    rules = CleaningRules(missing_tokens=("", "??"))
    input_df = create_df(spark, "passenger_nationality STRING", [("NA",), ("??",)])
    assert collect_tuples(
        input_df.selectExpr(FIELDS["passenger_nationality"].cleaned(rules))
    ) == [("NA",), (None,)]


def test_recode_passes_unmapped_values_through(spark):
    cases = {
        "Masculino": "M",
        "m": "M",
        "NoBinario": "X",
        "No Binario": "NO BINARIO",
        None: None,
    }
    assert_parses(spark, recode(normalize_key("text"), GENDER_CODES), cases)


def test_literal_escapes_quotes_and_backslashes(spark):
    text = 'it\'s a \\n "test" 100% _'
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def test_number_parses_valid_input_and_returns_null_otherwise(spark):
    invalid_inputs = [
        "abc",
        "12F",
        "3d",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "0x1A",
        "77,60",
        ".",
        "1 2",
        "٣",
    ]
    cases = {
        " 7 ": 7.0,
        "1e3": 1000.0,
        "-3": -3.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1e-999": 0.0,
    }
    assert_parses(
        spark,
        number("text"),
        cases | dict.fromkeys([*invalid_inputs, "9" * 5000 + "x"]),
    )


def test_parse_decimal_comma(spark):
    cases = {
        "77,60": 77.6,
        "1,234": 1.234,
        ",99": 0.99,
        "1.234,56": None,
        "$5,00": None,
    }
    assert_parses(spark, parse_decimal_comma("text"), cases)


def test_integer_parsing_truncates_toward_zero_and_rejects_overflow(spark):
    cases = {
        "34.9": 34,
        "-1.9": -1,
        "-.5": 0,
        "1.9e1": 19,
        "2147483647.9": 2**31 - 1,
        "3e9": None,
    }
    assert_parses(spark, whole("text"), cases | {"2147483648": None, "x": None})


def test_integer_parsing_preserves_64_bit_precision(spark):
    cases = {str(n): n for n in (2**53 + 1, 2**63 - 1, -(2**63))}
    assert_parses(
        spark, whole("text", "BIGINT"), cases | {str(2**63): None, "1e19": None}
    )


@pytest.mark.parametrize(
    ("patterns", "ambiguous"),
    [
        (DECLARED_PATTERNS, datetime(2024, 3, 5, 14, 30)),
        (DAY_FIRST_PATTERNS, datetime(2024, 5, 3, 14, 30)),
    ],
)
def test_parse_time(spark, patterns, ambiguous):
    invalid_inputs = [
        "31/02/2024 10:00",
        "1/1/0000 1:00",
        "1/1/24 1:00",
        "1/1/2024 1:5",
        "1/1/2024",
        "x",
    ]
    cases = {
        "03-05-2024 02:30 PM": ambiguous,
        "05/03/2024 14:30": datetime(2024, 3, 5, 14, 30),
        "03-25-2024 02:30 pm": datetime(2024, 3, 25, 14, 30),
        "01-13-2024 12:05 AM": datetime(2024, 1, 13, 0, 5),
        "03/25/2024 10:00": datetime(2024, 3, 25, 10),
        "25-03-2024 10:00 AM": datetime(2024, 3, 25, 10),
        " 2024-03-25 10:00:07\t": datetime(2024, 3, 25, 10, 0, 7),
        # These fall in the session time zone's DST gap and overlap, respectively.
        "10/3/2024 2:30": datetime(2024, 3, 10, 2, 30),
        "3/11/2024 1:30": datetime(2024, 11, 3, 1, 30),
    }
    assert_parses(
        spark, parse_time("text", patterns), cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_time_supports_custom_patterns(spark):
    expression = parse_time(
        "text", [*DECLARED_PATTERNS, "dd.MM.yyyy", "yyyy-MM-dd'T'HH:mm"]
    )
    cases = {
        "05.03.2024": datetime(2024, 3, 5),
        "2024-03-05T07:08": datetime(2024, 3, 5, 7, 8),
    }
    assert_parses(spark, expression, cases)
    with pytest.raises(ValueError, match="unsupported symbol"):
        parse_time("text", ["yyyy QQ"])


def test_infer_timestamp_parses_free_form_text(spark):
    expected_timestamp = datetime(2024, 3, 5, 14, 30)
    equivalent_inputs = [
        "05.03.2024 14h30",
        "5 March 2024, 2:30 p.m.",
        "Tue, Mar 5th 2024 at 2:30PM",
        "5 de marzo de 2024 14.30",
        "2024/03/05T14:30:00.250Z",
        "20240305T1430",
        "5-mar-24 14:30",
        "2024-03-05T14:30:00+02:00",
        "2024-03-05 14:30 -0600",
        "20240305T143000Z",
        "05-03-2024 2:30 pm UTC",
        "Tue, 05 Mar 2024 14:30:00 GMT",
        "Tue Mar 5 14:30:00 2024",
        "Tue Mar  5 14:30:00 UTC 2024",
        "14:30 05/03/2024",
    ]
    cases = {
        "03.25.2024": datetime(2024, 3, 25),
        "1/2/99 12 am": datetime(1999, 2, 1),
        "20240305": datetime(2024, 3, 5),
        "5 Sept 2024 10:00": datetime(2024, 9, 5, 10),
    }
    invalid_inputs = [
        "por confirmar",
        "45391.6",
        "########",
        "30/02/2024",
        "17/06/2024 25:10",
        "3/2024",
        " ",
    ]
    expected = (
        dict.fromkeys(equivalent_inputs, expected_timestamp)
        | cases
        | dict.fromkeys(invalid_inputs)
    )
    assert_parses(spark, infer_timestamp("text"), expected)


def test_free_form_job_lists_only_timestamps_that_fail_pattern_parsing(spark, tmp_path):
    data_dir = write_data(
        tmp_path,
        flight_feed=[
            feed_row(
                0,
                departure_datetime="05/03/2024 14:30",
                arrival_datetime="03.25.2024 8h07",
            ),
            feed_row(1, departure_datetime="NA", arrival_datetime="soon"),
        ],
        booking_feed=[feed_row(0, booking_datetime="01/02/2024")],
    )
    assert sorted(collect_tuples(timestamps_free_form(spark, data_dir))) == [
        (
            0,
            "arrival",
            "03.25.2024 8h07",
            datetime(2024, 3, 25, 8, 7),
            "month_first",
            True,
        ),
        (0, "booking", "01/02/2024", datetime(2024, 2, 1), "day_first", False),
        (1, "arrival", "soon", None, None, None),
    ]


def test_totals_stay_exact_when_merging_partial_aggregates(spark):
    rng = random.Random(1)
    groups = {
        "half": [1.005],
        "negative half": [-0.01, -0.02],
        "tenths": [0.1] * 10 + [0.005, None],
        "cancelling": [1e40, 100.0, 2e15, -1e40, 1.7e308, -2e15, -1.7e308],
        "large": [1000000000000000.1, 0.005, -3e15, 2e15],
        "mixed": [round(rng.uniform(-1e7, 1e7), rng.randint(0, 5)) for _ in range(300)],
    }

    def round_to_cents(amount: Decimal) -> float:
        return float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))

    expected = {("none", None, None), ("absurd", 1e300, 5e299)}
    for name, amounts in groups.items():
        decimals = [Decimal(repr(amount)) for amount in amounts if amount is not None]
        with localcontext(prec=400):
            expected.add(
                (
                    name,
                    round_to_cents(sum(decimals)),
                    round_to_cents(sum(decimals) / len(decimals)),
                )
            )

    groups |= {"none": [None], "absurd": [1e300, 0.5]}
    rows = [
        (name, n % 3, x)
        for name, amounts in groups.items()
        for n, x in enumerate(amounts)
    ]
    partial_totals_df = aggregate(
        create_df(spark, "name STRING, part INT, x DOUBLE", rows),
        ["name", "part"],
        f"{total('x')} AS amount",
        "count(x) AS amounts",
    )
    merged_total = merge_totals("amount")
    result_df = aggregate(
        partial_totals_df,
        ["name"],
        rounded_total(merged_total),
        rounded_mean(merged_total, "sum(amounts)"),
    )
    assert set(collect_tuples(result_df)) == expected


def test_extreme_prices_cancel_without_precision_loss(spark, tmp_path):
    common_keys = {"airline_key": 1, "currency_key": 1, "booking_date_key": 1}
    prices = {2: (1e40, 1e40), 3: (2e15, -1e40), 4: (100.0, 0.25)}
    data_dir = write_data(
        tmp_path,
        fact_flight=[
            common_keys
            | {
                "fact_key": day,
                "departure_date_key": day,
                "price_usd": price_usd,
                "ticket_price": ticket_price,
            }
            for day, (price_usd, ticket_price) in prices.items()
        ],
        dim_airline=[(1, "N1", "NORTH")],
        dim_date=make_dim_date_rows(date(2024, 3, 1), 4),
        dim_lookup=[(1, "currency", "USD")],
    )
    daily_rows = sorted(open_bookings_daily(spark, data_dir).collect())
    assert [row.open_value_usd for row in daily_rows] == [1e40, 2e15 + 100, 100]
    assert collect_tuples(revenue_by_currency(spark, data_dir)) == [("USD", 0.25, 3)]
