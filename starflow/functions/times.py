"""Parse timezone-naive timestamps from feed text in mixed formats."""

import re
from collections.abc import Sequence

from starflow.functions.text import PADDING, literal

# Spark datetime patterns in priority order. The feeds declare slash-separated dates as
# day-first and dash-separated AM/PM dates as month-first.
DECLARED_PATTERNS = (
    "d/M/yyyy H:mm",
    "M-d-yyyy h:mm a",
    "M/d/yyyy H:mm",
    "d-M-yyyy h:mm a",
    "yyyy-MM-dd HH:mm:ss",
)

# Compatibility mode: parse every ambiguous date as day-first.
DAY_FIRST_PATTERNS = (
    "d/M/yyyy H:mm",
    "d-M-yyyy h:mm a",
    "M/d/yyyy H:mm",
    "M-d-yyyy h:mm a",
    "yyyy-MM-dd HH:mm:ss",
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Regex for each pattern symbol. The resulting date and time are validated later.
_SYMBOL_REGEXES = {
    "yyyy": "(?!0000)[0-9]{4}",
    "M": "[0-9][0-9]?",
    "MM": "[0-9][0-9]",
    "d": "[0-9][0-9]?",
    "dd": "[0-9][0-9]",
    "H": "[0-9][0-9]?",
    "HH": "[0-9][0-9]",
    "h": "1[012]|0?[1-9]",
    "hh": "1[012]|0[1-9]",
    "mm": "[0-9][0-9]",
    "ss": "[0-9][0-9]",
    "a": "[AaPp][Mm]",
}


def _pattern_to_regex(pattern: str, **overrides: str) -> tuple[str, dict[str, str]]:
    """Convert a datetime pattern to a regex and a map of pattern letters to ``$n`` groups."""
    regex, groups = "", {}
    for match in re.finditer(r"'[^']+'|(.)\1*", pattern):
        symbol = match.group()
        if symbol in _SYMBOL_REGEXES:
            regex += f"({overrides.get(symbol[0], _SYMBOL_REGEXES[symbol])})"
            groups[symbol[0]] = f"${len(groups) + 1}"
        elif symbol.isalpha():
            raise ValueError(
                f"unsupported symbol {symbol!r} in time pattern {pattern!r}"
            )
        else:
            regex += re.escape(symbol.strip("'"))
    if not groups.keys() >= set("yMd") or ("h" in groups) != ("a" in groups):
        raise ValueError(
            f"time pattern {pattern!r} needs a whole date, and h and a together"
        )
    return rf"^{PADDING}{regex}{PADDING}\z", groups


def parse_time_with_pattern(text: str, pattern: str) -> str:
    """Parse text as ``timestamp_ntz``; null unless it is a valid timestamp matching the pattern.

    The parts are rearranged into ISO order and cast. This is faster than ``try_to_timestamp``,
    which would also shift timestamps that fall in a DST gap of the session time zone.
    """
    regex, groups = _pattern_to_regex(pattern)
    time_groups = (groups.get("H") or groups.get("h"), groups.get("m"), groups.get("s"))
    iso_template = "{y}-{M}-{d} ".format(**groups) + ":".join(
        group or "00" for group in time_groups
    )
    # Other text matches the second alternative, which leaves the groups empty and casts to null.
    catch_all_regex = f"(?s)^(?:{regex}|.*)"
    timestamp = f"try_cast(regexp_replace({text}, {literal(catch_all_regex)}, '{iso_template}') AS TIMESTAMP_NTZ)"
    # Skip the regex when the separator is absent, which rules out most other formats.
    if separator := re.search("[-/.]", pattern):
        timestamp = f"if(contains({text}, '{separator.group()}'), {timestamp}, NULL)"
    if "a" not in groups:
        return timestamp
    is_pm, is_twelve = (
        f"int({text} RLIKE {literal(_pattern_to_regex(pattern, **overrides)[0])})"
        for overrides in ({"a": "[Pp][Mm]"}, {"h": "12"})
    )
    return f"({timestamp} + ({is_pm} - {is_twelve}) * INTERVAL 12 HOUR)"


def parse_time(text: str, patterns: Sequence[str] = DECLARED_PATTERNS) -> str:
    """Parse text with the first matching pattern; null if none matches."""
    return f"coalesce({', '.join(parse_time_with_pattern(text, pattern) for pattern in patterns)})"


def matching_pattern_number(
    text: str, patterns: Sequence[str] = DECLARED_PATTERNS
) -> str:
    """Return the 1-based index of the pattern :func:`parse_time` uses; null if none matches."""
    branches = " ".join(
        f"WHEN {parse_time_with_pattern(text, pattern)} IS NOT NULL THEN {number}"
        for number, pattern in enumerate(patterns, start=1)
    )
    return f"CASE {branches} END"


def epoch_seconds(timestamp: str) -> str:
    """Convert a ``timestamp_ntz`` to Unix epoch seconds, independent of the session time zone."""
    return f"cast({timestamp} - {_EPOCH} AS BIGINT)"
