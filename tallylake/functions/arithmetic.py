"""Exact monetary arithmetic, so results do not depend on partitioning.

Operands are SQL expression strings, usually column names, because catalog views need SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,2)"

# With a numerator below this limit, a quotient of integers is either an exact rounding tie or at
# least 2**-48 (relative) from one. Scaling it by 1 + 2**-50 therefore breaks ties away from zero
# without affecting any other rounded result.
SMALL_NUMERATOR, STRETCH = 2**47, 1 + 2**-50


def ratio_sql(numerator: str, denominator: str, times: int = 1) -> str:
    """Build SQL for `times * numerator / denominator` as a double rounded to 2 decimal places.

    Ties round away from zero. Operands are integers or amounts with cent precision; a null operand
    or zero denominator yields null. Spark's decimal division keeps 6 decimal places, and rounding
    twice can be off by a cent. Small amounts are therefore divided as integer cents, for which
    doubles are precise enough. Large amounts use much slower high-precision decimals, with the
    quotient truncated to 3 decimal places before rounding.
    """
    num, denom = f"({numerator})", f"({denominator})"
    is_small = f"abs(double{num}) < {SMALL_NUMERATOR // (times * 10_000)}D"
    hundredths = f"rint(double{num} * 100) * {times * 100} / rint(double{denom} * 100)"
    double_sql = f"bigint(rint({hundredths} * {STRETCH!r}D)) / 100"
    scaled = f"({num} * {times * 1000}BD)"
    decimal_sql = (
        f"double(round(({scaled} - mod({scaled}, {denom})) / {denom}, -1)) / 1000"
    )
    return f"if({denom} = 0, NULL, if({is_small}, {double_sql}, {decimal_sql}))"


def percent_sql(part: str, total: str) -> str:
    """Build SQL for `part` as a percentage of `total`, rounded to 2 decimal places."""
    return ratio_sql(part, total, times=100)


def growth_sql(current: str, previous: str) -> str:
    """Build SQL for the percent change from `previous` to `current`, to 2 decimal places."""
    return percent_sql(f"{current} - {previous}", previous)


def percent(part: str, total: str) -> Column:
    """Return `part` as a percentage of `total`, to 2 decimal places; null if `total` is 0."""
    return F.expr(percent_sql(part, total))


def growth(current: str, previous: str) -> Column:
    """Return the percent change from `previous`, to 2 decimal places; null if `previous` is 0."""
    return F.expr(growth_sql(current, previous))


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")


def sum_or_zero(expr: str) -> Column:
    """Return the group sum, or 0 if the group has no non-null values."""
    return F.expr(f"coalesce(sum({expr}), 0)")


def mean(expr: str) -> Column:
    """Return the unrounded mean of an exact numeric column; `avg` limits decimals to 6 places."""
    return safe_divide(f"sum({expr})", f"count({expr})")


def mean_percent(expr: str) -> Column:
    """Return the group mean of percentages that have 2 decimal places.

    Values are summed as integer hundredths, which is exact and order-independent for doubles, so a
    mean of exactly 30 never becomes 29.999999 in a threshold comparison.
    """
    return F.expr(f"avg(rint({expr} * 100)) / 100")
