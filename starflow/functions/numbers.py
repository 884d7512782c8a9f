"""Parse numbers from feed text. Invalid values become null, with no errors or imputation."""

from starflow.functions.text import matches, strip

# Spark's built-in cast also accepts "12F", "3d", "NaN" and "Infinity", which are invalid in a feed.
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_SHORT_DECIMAL = r"[+-]?[0-9]{1,30}+(?:\.[0-9]*+)?"


def number(text: str) -> str:
    """Parse text as a finite double."""
    value = f"try_cast({strip(text)} AS DOUBLE)"
    is_finite = f"abs({value}) < double('Infinity')"
    return f"CASE WHEN {matches(text, _NUMBER)} AND {is_finite} THEN {value} END"


def parse_decimal_comma(text: str) -> str:
    """Parse like :func:`number`, treating every comma as a decimal point: ``77,60`` is 77.6."""
    return number(f"replace({text}, ',', '.')")


def whole(text: str, integer_type: str = "INT") -> str:
    """Parse text as an integer, truncating toward zero; null if it overflows ``integer_type``.

    Plain decimals are not cast through a double, so 64-bit identifiers keep full precision.
    """
    integer_part = f"substring_index({strip(text)}, '.', 1)"
    return (
        f"CASE WHEN {matches(text, _SHORT_DECIMAL)} THEN try_cast({integer_part} AS {integer_type}) "
        f"ELSE try_cast({number(text)} AS {integer_type}) END"
    )
