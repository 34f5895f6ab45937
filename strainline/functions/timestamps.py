"""Start-timestamp parsing.

Two rules exist.  On arrival the instrument's day-first format is required
(``d/M/yyyy H:m:s``); a non-blank cell that does not fit rejects the file.
A backfill instead infers one format per file from the file's first non-blank
cell, trying month-first before day-first, and leaves non-fitting cells NULL.
Both produce zone-less wall-clock times, so no session time zone can shift
them.

A cell's shape is tested once per pattern and its digit groups cut once;
each candidate format is then a cheap ``try_make_timestamp_ntz`` over them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strainline.functions.once import once

_WS = r"[\p{IsWhite_Space}\x1C-\x1F]+"
_TIME = r"(?:" + _WS + r"(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?"

# d/M/yyyy or M/d/yyyy, optionally followed by H:m or H:m:s.
SLASH = r"^(\d{1,2})/(\d{1,2})/(\d{4})" + _TIME + r"\z"
# yyyy-MM-dd, optionally followed by H:m or H:m:s after white space or T.
ISO = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:(?:" + _WS + r"|T)(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?\z"

# Precision codes of a cell: seconds, minutes, date only.
SECONDS, MINUTES, DATE_ONLY = "s", "m", "d"
# Field orders in inference priority.
MONTH_FIRST, DAY_FIRST, ISO_ORDER = "md", "dm", "iso"


def _make(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    # make_timestamp rolls second 60 into the next minute; that is not a real time.
    # The other bounds spare it most impossible dates, each of which costs it an exception.
    possible = mo.between(1, 12) & d.between(1, 31) & (h < 24) & (mi < 60) & (s < 60)
    return F.when(possible, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def candidates(cell: Column) -> Column:
    """Struct of the cell's readings: precision and one timestamp per field order.

    Each reading is NULL when the cell does not have that shape or names an
    impossible date or time.  After the shape test, the cell's runs of digits
    are its fields (3, 5 or 6 fields give date only, minutes or seconds).
    """
    digits = F.when(cell.rlike(SLASH) | cell.rlike(ISO), F.regexp_extract_all(cell, F.lit("[0-9]+"), F.lit(0)))
    fields = F.transform(digits, lambda part: part.try_cast("int"))
    return once(F.struct(F.contains(cell, F.lit("/")).alias("slash"), fields.alias("fields")), _readings)


def _readings(cut: Column) -> Column:
    """:func:`candidates` of a cell cut into its number ``fields``, which are NULL if it has no known shape."""
    fields, n = cut["fields"], F.size(cut["fields"])

    def num(i: int) -> Column:
        return F.get(fields, F.lit(i))

    h, mi, s = (F.coalesce(num(i), F.lit(0)) for i in (3, 4, 5))
    known, slash = fields.isNotNull(), fields.isNotNull() & cut["slash"]
    precision = F.when(n == 6, F.lit(SECONDS)).when(n == 5, F.lit(MINUTES)).otherwise(F.lit(DATE_ONLY))
    return F.struct(
        F.when(known, precision).alias("precision"),
        F.when(slash, _make(num(2), num(0), num(1), h, mi, s)).alias(MONTH_FIRST),
        F.when(slash, _make(num(2), num(1), num(0), h, mi, s)).alias(DAY_FIRST),
        F.when(known & ~slash, _make(num(0), num(1), num(2), h, mi, s)).alias(ISO_ORDER),
    )


def strict_from_candidates(cand: Column, cell: Column) -> tuple[Column, Column]:
    """Strict reading from :func:`candidates`, avoiding a second parse."""
    parsed = F.when(cand["precision"] == SECONDS, cand[DAY_FIRST])
    return parsed, (cell != "") & parsed.isNull()


def _orders(day_first: bool) -> tuple[str, str, str]:
    return (DAY_FIRST, MONTH_FIRST, ISO_ORDER) if day_first else (MONTH_FIRST, DAY_FIRST, ISO_ORDER)


def file_format(first: Column, day_first: bool = False) -> Column:
    """Format code ``order:precision`` fitting a file's first non-blank cell.

    Month-first wins over day-first (the other way round with ``day_first``),
    which wins over ISO; precision is the cell's own, since a format with
    seconds never fits a cell without them.  NULL when no format fits.
    """
    return F.coalesce(
        *[F.when(first[o].isNotNull(), F.concat(F.lit(o + ":"), first["precision"])) for o in _orders(day_first)]
    )


def inferred_from_candidates(cand: Column, fmt: Column, day_first: bool = False) -> Column:
    """A row's timestamp under its file's format; the first fitting one when none."""
    own = F.concat(F.lit(":"), cand["precision"])
    return (
        F.when(fmt.isNull(), F.coalesce(*[cand[o] for o in _orders(day_first)]))
        .when(fmt == F.concat(F.lit(MONTH_FIRST), own), cand[MONTH_FIRST])
        .when(fmt == F.concat(F.lit(DAY_FIRST), own), cand[DAY_FIRST])
        .when(fmt == F.concat(F.lit(ISO_ORDER), own), cand[ISO_ORDER])
    )
