"""The flight and booking feeds: their fields, how each is cleaned and what makes it faulty."""

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from starflow.functions.free_form import guess_time
from starflow.functions.numbers import decimal_comma_number, number, whole
from starflow.functions.text import (
    MISSING_TOKENS,
    fold,
    if_present,
    is_present,
    recode,
    strip,
)
from starflow.functions.times import DECLARED_PATTERNS, parse_time

# Spanish gender words in the booking feed, folded, and their codes.
GENDER_CODES = {"MASCULINO": "M", "FEMENINO": "F", "NOBINARIO": "X"}


@dataclass(frozen=True)
class Rules:
    """The cleaning choices that a caller can change.

    With ``guess_times``, a time that fits none of the patterns is guessed at instead of dropped.
    """

    time_patterns: tuple[str, ...] = DECLARED_PATTERNS
    guess_times: bool = False
    missing_tokens: tuple[str, ...] = MISSING_TOKENS


DEFAULT_RULES = Rules()


class Kind(Enum):
    AS_IS = auto()
    STRIPPED = auto()
    FOLDED = auto()
    GENDER = auto()
    TIME = auto()
    NUMBER = auto()
    PRICE = auto()
    COUNT = auto()
    IDENTIFIER = auto()


_TYPES = {
    Kind.TIME: TimestampNTZType(),
    Kind.NUMBER: DoubleType(),
    Kind.PRICE: DoubleType(),
    Kind.COUNT: IntegerType(),
    Kind.IDENTIFIER: LongType(),
}


@dataclass(frozen=True)
class Field:
    """One feed field.

    ``width`` is the longest cleaned text that the warehouse holds. A ``strict`` field must be
    readable if it is there. ``required_if`` says, over cleaned fields, when it must be there.
    """

    name: str
    kind: Kind
    width: int | None = None
    strict: bool = False
    required_if: str | None = None

    @property
    def type(self) -> DataType:
        """The type of the cleaned value."""
        return _TYPES.get(self.kind, StringType())

    @property
    def is_text(self) -> bool:
        return self.kind not in _TYPES

    @property
    def can_be_faulty(self) -> bool:
        return self.is_text or self.strict

    def cleaned(self, rules: Rules = DEFAULT_RULES) -> str:
        """SQL for the cleaned value, over the raw text in the column of this name."""
        return if_present(self.name, self._read(rules), rules.missing_tokens)

    def fault(self, raw: str, rules: Rules = DEFAULT_RULES) -> str:
        """SQL for ``required``, ``type``, ``length`` or null, over raw text and cleaned fields."""
        present = is_present(raw, rules.missing_tokens)
        cases = []
        if self.required_if:
            cases.append(f"WHEN NOT {present} AND {self.required_if} THEN 'required'")
        if self.strict:
            cases.append(f"WHEN {self.name} IS NULL AND {present} THEN 'type'")
        if self.is_text:
            cases.append(f"WHEN length({self.name}) > {self.width} THEN 'length'")
        return f"CASE {' '.join(cases)} END"

    def _read(self, rules: Rules) -> str:
        match self.kind:
            case Kind.AS_IS:
                return self.name
            case Kind.STRIPPED:
                return strip(self.name)
            case Kind.FOLDED:
                return fold(self.name)
            case Kind.GENDER:
                return recode(fold(self.name), GENDER_CODES)
            case Kind.TIME:
                time = parse_time(self.name, rules.time_patterns)
                return (
                    f"coalesce({time}, {guess_time(self.name)})"
                    if rules.guess_times
                    else time
                )
            case Kind.NUMBER:
                return number(self.name)
            case Kind.PRICE:
                return decimal_comma_number(self.name)
            case Kind.COUNT:
                return whole(self.name, "INT")
            case Kind.IDENTIFIER:
                return whole(self.name, "BIGINT")


@dataclass(frozen=True)
class Feed:
    """A feed, with the tables that hold its landed rows and its archived file lines."""

    name: str
    separator: str
    landed_table: str
    lines_table: str
    fields: tuple[Field, ...]

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]


FLIGHTS = Feed(
    name="flights",
    separator=",",
    landed_table="flight_feed",
    lines_table="flight_lines",
    fields=(
        Field("record_id", Kind.IDENTIFIER, strict=True, required_if="TRUE"),
        Field("airline_code", Kind.STRIPPED, width=5),
        Field(
            "airline_name",
            Kind.FOLDED,
            width=100,
            required_if="airline_code IS NOT NULL",
        ),
        Field("flight_number", Kind.AS_IS, width=20),
        Field("origin_airport", Kind.FOLDED, width=5),
        Field("destination_airport", Kind.FOLDED, width=5),
        Field("departure_datetime", Kind.TIME),
        Field("arrival_datetime", Kind.TIME),
        Field("duration_min", Kind.NUMBER),
        Field("status", Kind.STRIPPED, width=20),
        Field("delay_min", Kind.NUMBER),
        Field("aircraft_type", Kind.STRIPPED, width=20),
        Field("cabin_class", Kind.STRIPPED, width=30),
        Field("seat", Kind.AS_IS, width=10),
    ),
)

BOOKINGS = Feed(
    name="bookings",
    separator=";",
    landed_table="booking_feed",
    lines_table="booking_lines",
    fields=(
        Field("passenger_id", Kind.STRIPPED, width=50),
        Field("passenger_gender", Kind.GENDER, width=2),
        Field("passenger_age", Kind.COUNT),
        Field("passenger_nationality", Kind.AS_IS, width=5),
        Field("booking_datetime", Kind.TIME),
        Field("sales_channel", Kind.STRIPPED, width=50),
        Field("payment_method", Kind.STRIPPED, width=50),
        Field("ticket_price", Kind.PRICE),
        Field("currency", Kind.STRIPPED, width=5),
        Field("ticket_price_usd_est", Kind.NUMBER, strict=True),
        Field("bags_total", Kind.COUNT, strict=True),
        Field("bags_checked", Kind.COUNT, strict=True),
    ),
)

FEEDS = (FLIGHTS, BOOKINGS)
FIELDS = {field.name: field for feed in FEEDS for field in feed.fields}

# The three times of a ticket, by the role that each plays.
TIME_FIELDS = {
    "departure": "departure_datetime",
    "arrival": "arrival_datetime",
    "booking": "booking_datetime",
}

# A ticket is late if it is delivered more than this many days after its departure date.
LATE_AFTER_DAYS = 7
