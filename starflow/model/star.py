"""The star schema: ten dimensions and one fact table at the grain of a ticket."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from starflow.model.feeds import FIELDS


@dataclass(frozen=True)
class Column:
    """A stored column, loaded from a cleaned feed ``field`` or computed by a ``formula``."""

    name: str
    type: DataType
    field: str | None = None
    formula: str | None = None
    required: bool = False
    width: int | None = None


@dataclass(frozen=True)
class ModelTable:
    """A table whose first column is its surrogate key and whose second is its natural key."""

    table: str
    columns: tuple[Column, ...]

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def natural_key(self) -> Column:
        return self.columns[1]

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.type) for column in self.columns]
        )


@dataclass(frozen=True)
class Dimension(ModelTable):
    @property
    def name(self) -> str:
        return self.table.removeprefix("dim_")

    @property
    def attributes(self) -> tuple[Column, ...]:
        return self.columns[2:]


@dataclass(frozen=True)
class Role:
    """A foreign key of the fact table, and the feed field that holds its natural key."""

    key: str
    dimension: Dimension
    field: str


def _column_from_field(
    name: str, field_name: str | None = None, required: bool = False
) -> Column:
    """Build a column with the type and width of a feed field, which defaults to ``name``."""
    source = FIELDS[field_name or name]
    return Column(name, source.type, source.name, required=required, width=source.width)


def _build_dimension(
    name: str, key: str, natural_key: Column, *attributes: Column
) -> Dimension:
    columns = (
        Column(key, LongType()),
        replace(natural_key, required=True),
        *attributes,
    )
    return Dimension(f"dim_{name}", columns)


def _build_lookup_dimension(name: str, field_name: str) -> Dimension:
    return _build_dimension(
        name, "member_key", _column_from_field("member_value", field_name)
    )


AIRLINE = _build_dimension(
    "airline",
    "airline_key",
    _column_from_field("airline_code"),
    _column_from_field("airline_name", required=True),
)
AIRPORT = _build_dimension(
    "airport", "airport_key", _column_from_field("airport_code", "origin_airport")
)
PASSENGER = _build_dimension(
    "passenger",
    "passenger_key",
    _column_from_field("passenger_id"),
    _column_from_field("gender", "passenger_gender"),
    _column_from_field("age", "passenger_age"),
    _column_from_field("nationality", "passenger_nationality"),
)
DATE = _build_dimension(
    "date",
    "date_key",
    Column("calendar_date", DateType()),
    Column("cal_year", IntegerType(), formula="year(calendar_date)"),
    Column("cal_month", IntegerType(), formula="month(calendar_date)"),
    Column("cal_day", IntegerType(), formula="day(calendar_date)"),
    Column("cal_quarter", IntegerType(), formula="quarter(calendar_date)"),
)
CHANNEL = _build_lookup_dimension("channel", "sales_channel")
PAYMENT = _build_lookup_dimension("payment", "payment_method")
STATUS = _build_lookup_dimension("status", "status")
AIRCRAFT = _build_lookup_dimension("aircraft", "aircraft_type")
CABIN = _build_lookup_dimension("cabin", "cabin_class")
CURRENCY = _build_lookup_dimension("currency", "currency")

LOOKUPS = (CHANNEL, PAYMENT, STATUS, AIRCRAFT, CABIN, CURRENCY)
DIMENSIONS = (AIRLINE, AIRPORT, PASSENGER, DATE, *LOOKUPS)

# Dimensions that are loaded and looked up together. The passenger dimension grows with the fact
# table, so it is handled separately from the nine low-cardinality dimensions.
CODE_DIMENSIONS = (AIRLINE, AIRPORT, DATE, *LOOKUPS)
DIMENSION_GROUPS = (CODE_DIMENSIONS, (PASSENGER,))

# A dimension assigns surrogate keys to new members in the order its roles are listed here.
ROLES = (
    Role("airline_key", AIRLINE, "airline_code"),
    Role("origin_airport_key", AIRPORT, "origin_airport"),
    Role("destination_airport_key", AIRPORT, "destination_airport"),
    Role("passenger_key", PASSENGER, "passenger_id"),
    Role("departure_date_key", DATE, "departure_datetime"),
    Role("arrival_date_key", DATE, "arrival_datetime"),
    Role("booking_date_key", DATE, "booking_datetime"),
    Role("channel_key", CHANNEL, "sales_channel"),
    Role("payment_key", PAYMENT, "payment_method"),
    Role("status_key", STATUS, "status"),
    Role("aircraft_key", AIRCRAFT, "aircraft_type"),
    Role("cabin_key", CABIN, "cabin_class"),
    Role("currency_key", CURRENCY, "currency"),
)
ROLE_BY_KEY = {role.key: role for role in ROLES}

MEASURES = (
    _column_from_field("duration_min"),
    _column_from_field("delay_min"),
    _column_from_field("ticket_price"),
    _column_from_field("price_usd", "ticket_price_usd_est"),
    _column_from_field("bags_total"),
    _column_from_field("bags_checked"),
)

FACT = ModelTable(
    "fact_flight",
    (
        Column("fact_key", LongType()),
        _column_from_field("record_id", required=True),
        _column_from_field("flight_number"),
        _column_from_field("seat"),
        *(Column(role.key, LongType()) for role in ROLES),
        *MEASURES,
    ),
)

MODEL_TABLES = {model.table: model for model in (*DIMENSIONS, FACT)}

# Dimension attributes available for a fact: label -> (foreign key, dimension column).
LABELS = {
    "airline_code": ("airline_key", "airline_code"),
    "airline_name": ("airline_key", "airline_name"),
    "origin": ("origin_airport_key", "airport_code"),
    "destination": ("destination_airport_key", "airport_code"),
    "passenger_id": ("passenger_key", "passenger_id"),
    "gender": ("passenger_key", "gender"),
    "age": ("passenger_key", "age"),
    "nationality": ("passenger_key", "nationality"),
    "departure_date": ("departure_date_key", "calendar_date"),
    "cal_year": ("departure_date_key", "cal_year"),
    "cal_month": ("departure_date_key", "cal_month"),
    "arrival_date": ("arrival_date_key", "calendar_date"),
    "booking_date": ("booking_date_key", "calendar_date"),
    "sales_channel": ("channel_key", "member_value"),
    "payment_method": ("payment_key", "member_value"),
    "status": ("status_key", "member_value"),
    "aircraft_type": ("aircraft_key", "member_value"),
    "cabin_class": ("cabin_key", "member_value"),
    "currency": ("currency_key", "member_value"),
}
