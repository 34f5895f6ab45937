"""Numeric cell conversion.

A numeric cell is, after optional edge spaces, an optional sign and a decimal
number with an optional exponent, or ``inf``/``infinity`` in any case.
Everything else (``NaN``, ``1,5``, ``12 MPa``, ``1d``, ``1_000``, ``n/a``)
is unreadable and becomes NULL; Spark's own cast would accept some of those,
so the pattern guards it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strainline.functions.once import once

NUMBER = r"^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:inf(?:inity)?))\s*\z"
INTEGER = r"^\s*[+-]?\d+\s*\z"

_LONG_LIMIT = 9.223372036854775807e18


def to_double(cell: Column) -> Column:
    """The cell's value as a double, or NULL when it is not numeric."""
    return F.when(cell.rlike(NUMBER), cell.try_cast("double"))


def to_sample(cell: Column) -> tuple[Column, Column]:
    """(sample, non_integer) for a Sample cell.

    ``sample`` is the value when it is a finite whole number in 64-bit range
    (``3``, ``3.0`` and ``1e2`` give 3, 3 and 100); plain integer text is cast
    directly so that large ids keep every digit.  ``non_integer`` is true when
    the cell is numeric but ``sample`` is NULL (``3.5``, ``inf``, overflow).
    """

    def whole_number(d: Column) -> Column:
        whole = (
            d.isNotNull()
            & (F.abs(d) != F.lit(float("inf")))
            & (d == F.floor(d))
            & (d >= F.lit(-_LONG_LIMIT))
            & (d < F.lit(_LONG_LIMIT))
        )
        return F.when(whole, d.try_cast("long"))

    sample = F.when(cell.rlike(INTEGER), cell.try_cast("long")).otherwise(once(to_double(cell), whole_number))
    return sample, sample.isNull() & to_double(cell).isNotNull()


def is_finite(c: Column) -> Column:
    """Non-NULL and neither infinite nor NaN."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
