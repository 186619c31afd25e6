"""Normalization of manually entered text. Trimming removes only ASCII spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed(column: str) -> Column:
    """Trim a column, preserving case. Used for names."""
    return F.trim(column)


def upper_cased(column: str) -> Column:
    """Trim and uppercase a column. Used for codes."""
    return F.upper(F.trim(column))


def title_cased(column: str) -> Column:
    """Trim and title-case a column. Used for labels such as colours."""
    return F.initcap(F.trim(column))


def format_as_string(value: Column, data_type: str) -> Column:
    """Format a value as a string.

    Doubles use plain decimal notation. Timestamps are rounded to the nearest second, and the time
    is omitted at midnight.
    """
    if data_type == "double":
        return _format_plain_number(value)
    if data_type == "timestamp":
        shifted = (value + F.expr("INTERVAL 0.5 SECOND")).cast("string")
        return F.regexp_replace(shifted, r"( 00:00:00)?(\.\d+)?$", "")
    return value.cast("string")


def _format_plain_number(value: Column) -> Column:
    """Format a double in plain decimal notation, using the fewest digits that round-trip."""

    def to_plain_notation(scientific: Column) -> Column:
        digits = F.regexp_replace(
            F.substring_index(scientific, "e", 1), r"\.?0*$|\.", ""
        )
        point_pos = F.substring_index(scientific, "e", -1).cast("int") + 1
        return (
            F.when(
                point_pos <= 0,
                F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_pos), digits),
            )
            .when(point_pos >= F.length(digits), F.rpad(digits, point_pos, "0"))
            .otherwise(F.overlay(digits, F.lit("."), point_pos + 1, 0))
        )

    candidates = (
        F.format_string(f"%.{precision}e", F.abs(value)) for precision in (14, 15, 16)
    )
    shortest = F.coalesce(
        *(F.when(c.try_cast("double") == F.abs(value), c) for c in candidates)
    )
    sign = F.when(value < 0, "-").otherwise("")
    return F.concat(sign, F.transform(F.array(shortest), to_plain_notation)[0])


def quoted(identifier: str) -> str:
    """Quote a SQL identifier with backticks, escaping any embedded backticks."""
    return "`" + identifier.replace("`", "``") + "`"
