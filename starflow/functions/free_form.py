"""Infer timestamps from strings that match none of the declared patterns.

Inference requires a complete date: three parts in day-first, month-first or year-first order, with
common separators, English or Spanish month names and two- or four-digit years. A time of day may
appear after the date, before it or before the year. Timestamps are timezone-naive, so any offset
or zone is dropped and the local time is kept as written. Bare numbers, words and invalid dates or
times are not parsed.
"""

from starflow.functions.text import literal, strip

# English and Spanish month names in calendar order. Three- and four-letter prefixes also match.
MONTH_NAMES = (
    ("january", "enero"),
    ("february", "febrero"),
    ("march", "marzo"),
    ("april", "abril"),
    ("may", "mayo"),
    ("june", "junio"),
    ("july", "julio"),
    ("august", "agosto"),
    ("september", "septiembre"),
    ("october", "octubre"),
    ("november", "noviembre"),
    ("december", "diciembre"),
)

# Two-digit years at or above this value map to the 1900s, as in POSIX.
_CENTURY_PIVOT = 69

_DATE_PART = r"([0-9]{1,4}|[a-z]{3,10})(?:st|nd|rd|th)?"
_DATE_SEPARATOR = r"(?: del? | of |[-/., ]++)"
_WEEKDAY = r"(?:(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*,? )?"
_TIME_OF_DAY = r"([0-9]{1,2})(?:[:h.]([0-9]{2})?(?::([0-5][0-9])(?:\.[0-9]+)?)?)? ?(?:([ap])\.? ?m\.?)?"
_DATETIME_REGEX = rf"^{_WEEKDAY}{_DATE_PART}{_DATE_SEPARATOR}{_DATE_PART}{_DATE_SEPARATOR}{_DATE_PART}(?:(?:t|,? +(?:at )?){_TIME_OF_DAY})?\z"

_UTC_OFFSET = r"[+-](?:0[0-9]|1[0-4])(?::?[0-5][0-9])?"
_FULL_TIME_OF_DAY = r"([0-9]{1,2}[:h][0-9]{2}(?::[0-9.]+)?(?: ?[ap]\.?m\b\.?)?)"

# Regex replacements, applied in order, that normalize other formats to match _DATETIME_REGEX.
_REWRITES = {
    rf"(?<=[0-9m.])(?: ?(?:utc|gmt)(?:{_UTC_OFFSET}|[+-][0-9])?|z)(?= |\z)": "",
    rf"(:[0-9]{{2}}(?:\.[0-9]+)?(?: ?[ap]m)?|[0-9]t[0-9]{{4,6}}) ?{_UTC_OFFSET}(?= |\z)": "$1",
    r"^((?:19|20)[0-9]{2})([0-9]{2})([0-9]{2})(?![0-9])": "$1-$2-$3",
    r"^([0-9-]{10}[t ])([0-9]{2})([0-9]{2})([0-9]{2})?\z": "$1$2:$3:$4",
    rf"^{_FULL_TIME_OF_DAY},? +(?:on )?(.+)\z": "$2 $1",
    rf" {_FULL_TIME_OF_DAY} +([0-9]{{4}})\z": " $2 $1",
}


def infer_timestamp(text: str) -> str:
    """Parse text as ``timestamp_ntz`` using the first valid date order; null if none is valid."""
    first_valid = f"coalesce({', '.join(candidate_timestamps('parts').values())})"
    return (
        f"transform(array({extract_datetime_parts(text)}), parts -> {first_valid})[0]"
    )


def extract_datetime_parts(text: str) -> str:
    """Extract an array of three date parts, hour, minute, second and AM/PM marker (a or p).

    The result is null if no date is found.
    """
    normalized = f"lower({strip(text)})"
    for pattern, replacement in _REWRITES.items():
        normalized = (
            f"regexp_replace({normalized}, {literal(pattern)}, '{replacement}')"
        )
    matched = f"regexp_substr(btrim({normalized}, ':'), {literal(_DATETIME_REGEX)})"
    return f"split(regexp_replace({matched}, {literal(_DATETIME_REGEX)}, '$1,$2,$3,$4,$5,$6,$7'), ',')"


def candidate_timestamps(parts: str) -> dict[str, str]:
    """Return a timestamp expression for each date order, in order of preference.

    ``parts`` is the array produced by :func:`extract_datetime_parts`.
    """
    first, second, third = (f"{parts}[{index}]" for index in range(3))

    def make_timestamp(year: str, month: str, day: str) -> str:
        return f"try_make_timestamp_ntz({year}, {_parse_month(month)}, {_parse_short_int(day)}, {_parse_time_of_day(parts)})"

    return {
        "day_first": make_timestamp(_parse_year(third), second, first),
        "month_first": make_timestamp(_parse_year(third), first, second),
        "year_first": make_timestamp(
            f"if(length({first}) = 4, {_parse_year(first)}, NULL)", second, third
        ),
    }


def has_clock(parts: str) -> str:
    """Check whether the parts include a time of day. Timestamps default to midnight without one."""
    return f"{parts}[3] <> ''"


def _parse_short_int(part: str) -> str:
    return f"CASE WHEN {part} RLIKE '^[0-9][0-9]?$' THEN int({part}) END"


def _parse_year(part: str) -> str:
    expanded_year = (
        f"1900 + {_CENTURY_PIVOT} + pmod(int({part}) - {_CENTURY_PIVOT}, 100)"
    )
    return (
        f"CASE WHEN {part} RLIKE '^[1-9][0-9]{{3}}$' THEN int({part}) "
        f"WHEN {part} RLIKE '^[0-9]{{2}}$' THEN {expanded_year} END"
    )


def _parse_month(part: str) -> str:
    month_numbers = {
        spelling: number
        for number, names in enumerate(MONTH_NAMES, start=1)
        for name in names
        for spelling in (name, name[:3], name[:4])
    }
    entries = ", ".join(
        f"'{spelling}', {number}" for spelling, number in month_numbers.items()
    )
    return f"coalesce({_parse_short_int(part)}, try_element_at(map({entries}), {part}))"


def _parse_time_of_day(parts: str) -> str:
    hour, minute, second = (
        f"coalesce({_parse_short_int(f'{parts}[{index}]')}, 0)" for index in (3, 4, 5)
    )
    am_pm = f"{parts}[6]"
    hour_of_day = (
        f"CASE WHEN {am_pm} = '' THEN {hour} "
        f"WHEN {hour} <= 12 THEN pmod({hour}, 12) + if({am_pm} = 'p', 12, 0) END"
    )
    return f"{hour_of_day}, {minute}, {second}"
