"""Clean feed rows, join them into tickets and validate the tickets.

A *ticket* is the flight row and the booking row that share a ``row_pos``; a missing side is all
null. It is *valid* if no field has a validation fault, so it can be loaded into the warehouse.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from starflow.functions.text import literal
from starflow.model.feeds import (
    BOOKINGS,
    DEFAULT_RULES,
    FIELDS,
    FLIGHTS,
    Feed,
    Field,
    CleaningRules,
)
from starflow.operators.grouping import aggregate
from starflow.operators.projection import prevent_filter_pushdown, project_wide

_CHECKED_FIELDS = [field for field in FIELDS.values() if field.can_be_faulty]


def select_cleaned_columns(
    df: DataFrame,
    fields: Iterable[str],
    keep: Iterable[str] = ("row_pos",),
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Select the ``keep`` columns and the cleaned ``fields``. No rows are dropped."""
    return project_wide(
        df, keep, {name: FIELDS[name].cleaned(rules) for name in fields}
    )


def clean(
    df: DataFrame,
    fields: Iterable[str],
    keep: Iterable[str] = ("row_pos",),
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Like :func:`select_cleaned_columns`, but later filters do not re-evaluate the cleaning."""
    return prevent_filter_pushdown(select_cleaned_columns(df, fields, keep, rules))


def pair(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Full outer join the feeds on ``row_pos``, adding ``has_flight`` and ``has_booking``.

    ``delivered_on`` comes from the flight row, falling back to the booking row.
    """

    def tag_side(df: DataFrame, name: str) -> DataFrame:
        date_expr = "delivered_on" if "delivered_on" in df.columns else "date(NULL)"
        tagged_df = df.selectExpr(
            "*", f"{date_expr} AS _{name}_day", f"TRUE AS _{name}"
        )
        return tagged_df.drop("delivered_on")

    joined_df = tag_side(flights, "flight").join(
        tag_side(bookings, "booking"), "row_pos", "full"
    )
    return joined_df.selectExpr(
        "* EXCEPT (_flight, _flight_day, _booking, _booking_day)",
        "coalesce(_flight_day, _booking_day) AS delivered_on",
        "_flight IS NOT NULL AS has_flight",
        "_booking IS NOT NULL AS has_booking",
    )


def get_all_tickets(
    flights: DataFrame,
    bookings: DataFrame,
    fields: Sequence[str],
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return all tickets from the two landed feeds, valid or not, with ``fields`` cleaned."""

    def clean_feed(df: DataFrame, feed: Feed) -> DataFrame:
        return clean(
            df, _filter_feed_fields(feed, fields), ("row_pos", "delivered_on"), rules
        )

    return pair(clean_feed(flights, FLIGHTS), clean_feed(bookings, BOOKINGS))


def get_valid_tickets(
    flights: DataFrame,
    bookings: DataFrame,
    fields: Sequence[str],
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return ``row_pos`` and the cleaned ``fields`` for each valid ticket.

    Each side is validated before the join, so only the requested fields are shuffled.
    """

    def validate_feed(df: DataFrame, feed: Feed) -> DataFrame:
        output_columns = _filter_feed_fields(feed, fields)
        checked_fields = [field for field in feed.fields if field.can_be_faulty]
        columns_to_clean = dict.fromkeys(
            [*output_columns, *(field.name for field in checked_fields)]
        )
        raw_exprs = _raw_column_exprs(
            field for field in checked_fields if field.strict or field.required_if
        )
        cleaned_df = clean(df, columns_to_clean, ["row_pos", *raw_exprs], rules)
        return cleaned_df.selectExpr(
            "row_pos",
            *output_columns,
            f"{_is_valid_expr(checked_fields, rules)} AS is_valid",
        )

    # A booking without a flight has no record_id, so a valid ticket always has a flight row.
    valid_flights_df = (
        validate_feed(flights, FLIGHTS).filter("is_valid").drop("is_valid")
    )
    joined_df = valid_flights_df.join(
        validate_feed(bookings, BOOKINGS), "row_pos", "left"
    )
    return joined_df.filter("coalesce(is_valid, TRUE)").drop("is_valid")


def stage(tickets_df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean all 26 fields of raw tickets and add ``is_valid``.

    Every ticket gets a ``checksum`` of its raw values. Invalid tickets also keep those values in
    the ``raw`` map column.
    """
    passthrough_columns = [name for name in tickets_df.columns if name not in FIELDS]
    cleaned_df = select_cleaned_columns(
        tickets_df,
        FIELDS,
        [*passthrough_columns, *_raw_column_exprs(FIELDS.values())],
        rules,
    )
    raw_columns = ", ".join(f"raw_{name}" for name in FIELDS)
    raw_map_expr = f"map_from_arrays(array({', '.join(map(literal, FIELDS))}), array({raw_columns}))"
    check_exprs = {
        "is_valid": _is_valid_expr(_CHECKED_FIELDS, rules),
        "checksum": f"xxhash64(row_pos, {raw_columns})",
    }
    validated_df = project_wide(cleaned_df, ["*"], check_exprs)
    return validated_df.selectExpr(
        f"* EXCEPT ({raw_columns})", f"if(is_valid, NULL, {raw_map_expr}) AS raw"
    )


def with_faults(
    staged_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``faults``, an array of (field_name, fault, raw_value) for each invalid ticket."""
    fault_structs = []
    for field in _CHECKED_FIELDS:
        name = literal(field.name)
        fault = field.fault(f"raw[{name}]", rules)
        fault_structs.append(
            f"struct({name} AS field_name, {fault} AS fault, raw[{name}] AS raw_value)"
        )
    faults_expr = (
        f"filter(array({', '.join(fault_structs)}), reason -> reason.fault IS NOT NULL)"
    )
    return staged_df.selectExpr("*", f"if(is_valid, NULL, {faults_expr}) AS faults")


def get_rejected_tickets(
    staged_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return invalid staged tickets in the quarantine schema, with raw values and all faults."""
    invalid_df = with_faults(staged_df.filter("NOT is_valid"), rules)
    return invalid_df.select("row_pos", "delivered_on", "raw", "faults")


def count_faults(
    staged_df: DataFrame,
    group_by: Sequence[str] = (),
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Count invalid staged tickets by field, fault and any ``group_by`` columns."""
    faults_df = get_rejected_tickets(staged_df, rules).selectExpr(
        *group_by, "inline(faults)"
    )
    return aggregate(
        faults_df, [*group_by, "field_name", "fault"], "count(*) AS tickets"
    )


def _filter_feed_fields(feed: Feed, names: Iterable[str]) -> list[str]:
    return [name for name in names if FIELDS[name] in feed.fields]


def _raw_column_exprs(fields: Iterable[Field]) -> list[str]:
    return [f"{field.name} AS raw_{field.name}" for field in fields]


def _is_valid_expr(fields: Iterable[Field], rules: CleaningRules) -> str:
    fault_exprs = ", ".join(field.fault(f"raw_{field.name}", rules) for field in fields)
    return f"coalesce({fault_exprs}) IS NULL"
