"""Tests for ratio rounding (checked against exact fractions) and date arithmetic."""

from __future__ import annotations

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallylake.functions.arithmetic import (
    AMOUNT_TYPE,
    SMALL_NUMERATOR,
    mean_percent,
    ratio_sql,
)
from tallylake.functions.dates import subtract_months, to_utc_date
from tests.samples import make_df, make_message, collect_tuples


def divide_half_up(numerator, divisor, multiplier):
    if numerator is None or not divisor:
        return None
    hundredths = Fraction(numerator) * multiplier * 100 / Fraction(divisor)
    return math.copysign(math.floor(abs(hundredths) + Fraction(1, 2)) / 100, hundredths)


@pytest.mark.parametrize("times", [1, 30, 100])
def test_ratio_matches_exact_quotient_rounded_once(spark, times):
    rng = random.Random(times)
    cents = [(None, 5), (5, None), (5, 0), (0, 5), (201, 200), (-201, 200), (1, -8)]
    for digits in range(1, 26):
        factor = rng.randrange(1, 10**digits)
        tie_numerator = (2 * rng.randrange(-999, 999) + 1) * factor
        cents += [(tie_numerator + delta, 200 * times * factor) for delta in (-1, 0, 1)]
    for _ in range(500):
        # Rounding ties and near-ties on both sides of the numerator limit for double arithmetic.
        odd = 2 * rng.randrange(10 ** rng.randrange(10)) + 1
        factor = int(SMALL_NUMERATOR / (100 * times) * rng.uniform(0.5, 1.2)) // odd
        cents += [
            (odd * factor, rng.choice([200, -200]) * times * factor + delta)
            for delta in (-1, 0, 1)
        ]
    pairs = [
        tuple(None if c is None else Decimal(f"{c}e-2") for c in pair) for pair in cents
    ]
    result = make_df(spark, f"n {AMOUNT_TYPE}, d {AMOUNT_TYPE}", pairs).selectExpr(
        ratio_sql("n", "d", times)
    )
    assert collect_tuples(result) == [(divide_half_up(n, d, times),) for n, d in pairs]


def test_ratio_handles_quotient_exceeding_64_bits(spark):
    pair = Decimal("-9999999999999999.99"), Decimal("0.01")
    result = make_df(spark, f"n {AMOUNT_TYPE}, d {AMOUNT_TYPE}", [pair]).selectExpr(
        ratio_sql("n", "d", 100)
    )
    assert result.first()[0] == pytest.approx(-1e20)


def test_mean_percent_is_exact_at_threshold(spark):
    margins = make_df(spark, "margin double", [(0.1,), (29.7,), (60.2,)] * 7)
    assert margins.agg(mean_percent("margin")).first()[0] == 30.0


def test_subtract_months_preserves_month_end():
    assert subtract_months(date(2008, 12, 31), 6) == date(2008, 6, 30)
    assert subtract_months(date(2008, 6, 30), -6) == date(2008, 12, 31)
    assert subtract_months(date(2008, 3, 30), 1) == date(2008, 2, 29)


@given(st.dates(date(1900, 1, 1), date(2100, 1, 1)), st.integers(-500, 500))
def test_subtract_months_shifts_by_whole_months(day, months):
    shifted = subtract_months(day, months)
    assert (day.year - shifted.year) * 12 + day.month - shifted.month == months
    assert shifted.day == day.day or day.day >= 28


def test_to_utc_date_ignores_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    messages = make_df(
        session,
        "id bigint, sentat timestamp",
        [make_message(1, 23, ()), make_message(2, 24, ())],
    )
    assert collect_tuples(messages.select(to_utc_date("sentat"))) == [
        (date(2009, 1, 1),),
        (date(2009, 1, 2),),
    ]
