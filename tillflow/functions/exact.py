"""Compare fractions and products of whole numbers exactly, where a double or ``decimal(38)`` would round."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGIT_BITS = 23
HALF = 10 ** 15


def exact_fraction(numerator: Column, denominator: Column) -> Column:
    """A sort key for ``numerator / denominator``, both whole and positive: equal fractions have equal keys.

    Four digits of 23 bits follow the whole part, which tells apart any two fractions of numbers below 2^40.
    """
    rest, digits = numerator.cast("long"), []
    for _ in range(5):
        digit = F.call_function("div", rest, denominator)
        digits.append(digit)
        rest = F.shiftleft(rest - digit * denominator, DIGIT_BITS)
    return F.struct(*[d.alias(f"digit{i}") for i, d in enumerate(digits)])


def _whole(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def _split(c: Column) -> tuple[Column, Column]:
    """How often ``HALF`` goes into a number (rounded down), and what remains."""
    half = F.lit(HALF).cast("decimal(16,0)")
    low = _whole(F.pmod(c, half))
    return _whole(_whole(c - low) / half), low


def wide_product(x: Column, y: Column) -> Column:
    """The product of two whole numbers of up to 30 digits, with sign, as a struct that compares as the product would."""
    (x1, x0), (y1, y0) = _split(_whole(x)), _split(_whole(y))

    def times(a: Column, b: Column) -> Column:
        return _whole(a.cast("decimal(19,0)") * b.cast("decimal(19,0)"))

    carry, low = _split(times(x0, y0))
    carry, middle = _split(_whole(_whole(times(x1, y0) + times(x0, y1)) + carry))
    return F.struct(_whole(times(x1, y1) + carry).alias("high"), middle.alias("middle"), low.alias("low"))
