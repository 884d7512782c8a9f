"""Deterministic sums and means of finite doubles, independent of partitioning.

Floating-point addition is order-dependent, which can change a rounded result by a cent. These
aggregates sum each double's printed decimal value instead. No decimal type covers the full double
range, so a *total* is a struct: a decimal sum for ordinary amounts, plus the cents of very large
amounts summed in fixed-width digit groups. Both are exact, so totals can be stored and merged.
"""

from pyspark.sql import DataFrame

_DECIMAL = "DECIMAL(38, 17)"
_LARGE_AMOUNT_THRESHOLD = "1e15"

# Twelve digit groups fit any double in cents, with headroom to sum a trillion values.
_GROUPS, _DIGITS = 12, 26
_WHOLE = "DECIMAL(38, 0)"
_BASE = f"{10**_DIGITS}BD"

# Whole-cent amounts below this limit are summed as integers, which is several times faster than
# summing wide decimals. Overflow would take about a trillion rows in one aggregation group.
_INTEGER_SUM_LIMIT = "1e5"


def has_large_amounts(df: DataFrame, amount: str) -> bool:
    """Check whether any amount needs digit groups. Parquet statistics usually avoid a full scan.

    If none does, passing ``huge=False`` to all the functions below gives the same result with a
    smaller query plan.
    """
    large_df = df.filter(
        f"{amount} >= {_LARGE_AMOUNT_THRESHOLD} OR {amount} <= -{_LARGE_AMOUNT_THRESHOLD}"
    )
    return dict(df.dtypes)[amount] != "int" and not large_df.isEmpty()


def total(amount: str, huge: bool = True) -> str:
    """Aggregate a numeric expression into a total struct, ignoring nulls."""
    cents = f"rint({amount} * 1e2)"
    fits_integer_cents = (
        f"abs({amount}) < {_INTEGER_SUM_LIMIT} AND {cents} / 1e2 = {amount}"
    )
    is_large = f"abs({amount}) >= {_LARGE_AMOUNT_THRESHOLD}"
    cents_sum = f"sum(if({fits_integer_cents}, bigint({cents}), 0))"
    decimal_sum = _sum_where(
        f"NOT ({fits_integer_cents} OR {is_large})",
        f"cast({amount} AS DECIMAL(38, 18))",
    )
    exact_sum = f"if(count({amount}) > 0, {cents_sum} * 0.01 + coalesce({decimal_sum}, 0), NULL)"
    if not huge:
        return _build_total(exact_sum, [])

    # Zero-pad to a fixed width, allowing one extra character for the decimal point.
    digits = f"replace(format_string('%0{_GROUPS * _DIGITS + 1}.2f', abs(double({amount}))), '.')"
    digit_groups = (
        f"if({amount} < 0, '-', '') || substr({digits}, {index * _DIGITS + 1}, {_DIGITS})"
        for index in reversed(range(_GROUPS))
    )
    return _build_total(
        exact_sum,
        [_sum_where(is_large, f"cast({group} AS {_WHOLE})") for group in digit_groups],
    )


def merge_totals(totals: str, window: str = "", huge: bool = True) -> str:
    """Merge total structs as an aggregate, or as a window function if ``window`` is given."""
    over_clause = f" OVER ({window})" if window else ""
    digit_groups = [
        f"sum({totals}.huge[{index}]){over_clause}" for index in range(_GROUPS * huge)
    ]
    return _build_total(f"sum({totals}.exact){over_clause}", digit_groups)


def rounded_total(total_expr: str, huge: bool = True) -> str:
    """Convert a total to a double rounded to 2 places, half away from zero; null if empty."""
    return _finalize_total(total_expr, "{}", huge)


def rounded_mean(total_expr: str, count: str, huge: bool = True) -> str:
    """Divide a total by its value count and round as in :func:`rounded_total`."""
    return _finalize_total(total_expr, f"try_divide({{}}, {count})", huge)


def _sum_where(condition: str, value: str) -> str:
    """Sum ``value`` over the rows that match ``condition``.

    ``FILTER`` skips the slow decimal buffer update for other rows, but does not prevent ``value``
    from being evaluated, so the ``if`` is also needed.
    """
    return f"sum(if({condition}, {value}, NULL)) FILTER (WHERE {condition})"


def _build_total(exact_sum: str, digit_groups: list[str]) -> str:
    """Build a total struct. Digit groups are ordered least significant first."""
    return f"named_struct('exact', cast({exact_sum} AS {_DECIMAL}), 'huge', array({', '.join(digit_groups)}))"


def _finalize_total(total_expr: str, formula: str, huge: bool) -> str:
    """Apply ``formula`` to a total and round the result to 2 places.

    Values outside the decimal range are not rounded, as doubles that large have no cent precision.
    """
    if not huge:
        return f"double(round({formula.format(f'{total_expr}.exact')}, 2))"
    ordinary_result = _finalize_total("total", formula, huge=False)
    decimal_result = formula.format(
        f"try_add(try_cast(huge AS {_DECIMAL}), total.exact)"
    )
    double_fallback = formula.format("double(huge) + double(total.exact)")
    large_sum = f"coalesce({_large_sum_as_string('')}, {_large_sum_as_string('-')})"
    large_result = f"transform(array({large_sum}), huge -> coalesce(double(round({decimal_result}, 2)), {double_fallback}))[0]"
    result = f"if(array_max(total.huge) IS NULL, {ordinary_result}, {large_result})"
    return f"transform(array({total_expr}), total -> {result})[0]"


def _large_sum_as_string(sign: str) -> str:
    """Format the sum of large amounts as a string, propagating carries across digit groups.

    The result is null if the sum's sign is the opposite of ``sign``.
    """
    value = f"(done.carry + {sign}coalesce(part, 0))"
    digits = f"pmod({value}, {_BASE})"
    return (
        f"aggregate(total.huge, struct(cast(0 AS {_WHOLE}) AS carry, '' AS digits), (done, part) ->"
        f" struct(cast(({value} - {digits}) / {_BASE} AS {_WHOLE}) AS carry,"
        f" lpad(string({digits}), {_DIGITS}, '0') || done.digits AS digits),"
        f" done -> if(done.carry < 0, NULL, '{sign}' || done.carry || done.digits || 'E-2'))"
    )
