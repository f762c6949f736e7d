"""Exact decimal and float rounding expressions.

Two rounding rules meet in this domain. Stored prices and every metric are
exact decimals rounded half away from zero (Spark's ``round`` on decimals).
Prices landed by the extractor are doubles rounded to cents the NumPy way:
scale, round to the nearest integer with halves to even, scale back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE = DecimalType(15, 4)
RETURN_PCT = DecimalType(10, 4)
VOLATILITY = DecimalType(15, 6)
CENTS = DecimalType(15, 2)
RETURN_CENTS = DecimalType(10, 2)
RATIO = DecimalType(18, 6)


def percent_change(new: Column, old: Column, scale: int) -> Column:
    """``round((new - old) / old * 100, scale)`` on exact decimals.

    Multiplying before dividing keeps 18 fractional digits, so ties round
    exactly. Under ANSI mode a zero ``old`` fails the job.
    """
    return F.round((new - old) * F.lit(100) / old, scale)


def exact_mean(values: Column, scale: int) -> Column:
    """Mean of a decimal column, rounded once to ``scale`` places.

    ``avg`` on decimals rounds to scale + 4 first, which can misround ties
    for long inputs; dividing the sum by the count keeps 17 places.
    """
    return F.round(F.sum(values) / F.count(values), scale)


def windowed_mean(values: Column, window, scale: int) -> Column:
    """Exact mean over a window frame, rounded once to ``scale`` places."""
    return F.round(F.sum(values).over(window) / F.count(values).over(window), scale)


def round_cents_half_even(x: Column) -> Column:
    """A double rounded to 2 places as NumPy does: ``rint(x * 100) / 100``.

    ``x * 100`` is computed in double arithmetic and ``rint`` rounds halves to
    even, so 0.125 gives 0.12 and 2.675 gives 2.68. NaN stays NaN.
    """
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def ieee_divide(num: Column, den: Column) -> Column:
    """Double division with IEEE results for a zero divisor.

    Spark returns NULL (or fails under ANSI) for ``x / 0``; a float pipeline
    gives an infinity, or NaN for ``0 / 0`` and NaN inputs. A NULL input
    (a missing value) gives NULL.
    """
    inf = F.lit(float("inf"))
    return (
        F.when(num.isNull() | den.isNull(), F.lit(None).cast("double"))
        .when(den != 0, num / den)
        .when(F.isnan(num) | (num == 0), F.lit(float("nan")))
        .when(num > 0, inf)
        .when(num < 0, -inf)
    )
