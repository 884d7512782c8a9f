"""Clean feed text: missing values, whitespace, case normalization and recoding."""

from collections.abc import Iterable, Mapping

# Strings that represent a missing value. Matching is case- and whitespace-sensitive.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Unicode whitespace plus the separators U+001C to U+001F. The highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Regex that matches zero or more WHITE_SPACE characters.
PADDING = r"[\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}]*+"


def literal(value: str) -> str:
    """Quote a Python string as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def matches(text: str, pattern: str) -> str:
    """Check whether the text fully matches a regex, ignoring leading and trailing whitespace."""
    # The first alternative is a fast path, since most values have no padding.
    anchored = rf"^(?:{pattern}|{PADDING}(?:{pattern}){PADDING})\z"
    return f"{text} RLIKE {literal(anchored)}"


def is_present(text: str, tokens: Iterable[str] = MISSING_TOKENS) -> str:
    """Check that the text is neither null nor a missing-value token. The result is never null."""
    return f"({text} IS NOT NULL AND {text} NOT IN ({', '.join(map(literal, tokens))}))"


def if_present(
    text: str, value: str | None = None, tokens: Iterable[str] = MISSING_TOKENS
) -> str:
    """Return ``value`` (by default the text itself), or null if the text is missing."""
    return f"CASE WHEN {is_present(text, tokens)} THEN {value or text} END"


def strip(text: str) -> str:
    """Strip surrounding whitespace, including the tabs and no-break spaces that ``trim`` leaves.

    Trimming by a character set is slow, so text that begins and ends in visible ASCII skips it.
    """
    last_byte = f"substring(binary({text}), -1)"
    is_trimmed = f"{text} >= '!' AND {text} <= '~' AND {last_byte} >= X'21' AND {last_byte} <= X'7E'"
    return f"if({is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def normalize_key(text: str) -> str:
    """Strip and uppercase a natural key for comparison."""
    return f"upper({strip(text)})"


def recode(text: str, replacements: Mapping[str, str]) -> str:
    """Replace values by exact match. Unmapped values and nulls pass through."""
    entries = ", ".join(
        f"{literal(old)}, {literal(new)}" for old, new in replacements.items()
    )
    return f"coalesce(try_element_at(map({entries}), {text}), {text})"
