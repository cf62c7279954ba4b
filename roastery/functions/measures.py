"""Exact rounded quotients.

Spark's ``avg`` of a decimal rounds to six places before any later rounding,
and its decimal division narrows the scale when operands are wide, so a
quotient near a half cent can round the wrong way.  ``ratio`` instead rounds
the exact quotient once, half away from zero, using integer arithmetic on
the unscaled values.  It is built from built-in expressions only, so it stays
inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roastery.schemas import RATIO

_WIDE_INT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unscaled(col: Column) -> Column:
    # Every operand has at most two decimals, so times 100 is a whole number.
    return (col.cast("decimal(36,2)") * F.lit(100)).cast(_WIDE_INT)


def quotient(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """The quotient of two whole numbers of 0 or more, rounded half up to at most 6 ``places``.

    NULL when either side is NULL or the denominator is 0.
    """
    a, b = (_col(c).cast(_WIDE_INT) for c in (numerator, denominator))
    top = (F.lit(2 * 10**places) * a + b).cast(_WIDE_INT)
    bottom = (F.lit(2) * b).cast(_WIDE_INT)
    whole = F.when(b != 0, ((top - top % bottom) / bottom).cast(_WIDE_INT))
    return (whole / F.lit(10**places)).cast(f"decimal({19 + places},{places})")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` rounded half away from zero to 2 places.

    NULL when either side is NULL or the denominator is 0.  Operands may be
    integers or decimals with at most two places.  The result is DECIMAL(23,2).
    """
    a = _unscaled(_col(numerator))
    b = _unscaled(_col(denominator))
    # hundredths = floor((200|a| + |b|) / 2|b|) = round_half_up(100 |a| / |b|)
    top = (F.lit(200) * F.abs(a) + F.abs(b)).cast(_WIDE_INT)
    bottom = (F.lit(2) * F.abs(b)).cast(_WIDE_INT)
    whole = ((top - top % bottom) / bottom).cast(_WIDE_INT)
    hundredths = F.when(b != 0, F.signum(a).cast("int") * F.signum(b).cast("int") * whole)
    return (hundredths.cast(_WIDE_INT) / F.lit(100)).cast(RATIO)
