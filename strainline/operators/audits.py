"""Per-report audits: footers, headers and timestamp readings.

Like extraction, each audit is a column expression over the report's own
row, so none of them shuffles the reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.functions import numbers as nf
from strainline.functions import text as tf
from strainline.functions import timestamps as tsf
from strainline.layout import DEFAULT_LAYOUT, TIMESTAMP, ReportLayout
from strainline.operators.columns import header_positions

# Tolerance when comparing a printed footer value with a recomputed one.
ABS_TOL = 0.0005
REL_TOL = 0.0001


def footer_rows(df: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> Column:
    """The footer block as ``array<struct<label, measurements...>>``, first row per label.

    The block runs from the first footer row up to the first later row that
    is not one; measurement cells are bound by header and read as numbers.
    """
    fp = F.col("footer_position")
    n = F.size("raw_rows")
    after = F.slice("footer_flags", fp, F.greatest(n - fp + 1, F.lit(0)))
    stop = F.array_position(after, False)
    length = F.when(stop > 0, stop - 1).otherwise(F.size(after))
    block = F.slice("raw_rows", fp, length)
    labels = F.transform(block, lambda r: tf.normalised_label(F.get(r, F.col("sample_pos") - 1)))
    rows = F.transform(
        block,
        lambda r, i: F.struct(
            F.get(labels, i).alias("label"),
            (F.array_position(labels, F.get(labels, i)) == i + 1).alias("_first"),
            *[nf.to_double(F.get(r, F.col(f"_pos_{m}") - 1)).alias(m) for m in layout.measurements],
        ),
    )
    return F.transform(F.filter(rows, lambda s: s["_first"]), lambda s: s.dropFields("_first"))


def with_footer_rows(df: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    return header_positions(df, layout).withColumn("footer_block", footer_rows(df, layout))


def computed_statistics(rows: Column, layout: ReportLayout = DEFAULT_LAYOUT) -> Column:
    """mean, sample sd, min and max of each measurement over accepted rows' finite values.

    One pass per measurement with Welford's update (count, mean, sum of
    squared deviations), so the cost is linear in the file's rows.  Returns
    ``map<string, struct<mean, sd, min, max>>`` keyed by measurement.
    """
    start = F.struct(F.lit(0).alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))

    def step(acc: Column, x: Column) -> Column:
        n = acc["n"] + 1
        delta = x - acc["mean"]
        mean = acc["mean"] + delta / n
        return F.struct(n.alias("n"), mean.alias("mean"), (acc["m2"] + delta * (x - mean)).alias("m2"))

    entries = []
    for m in layout.measurements:
        vals = F.filter(F.transform(rows, lambda r: r[m]), lambda x: nf.is_finite(x))
        acc = F.aggregate(vals, start, step)
        n = acc["n"]
        entries += [
            F.lit(m),
            F.struct(
                F.when(n > 0, acc["mean"]).alias("mean"),
                F.when(n > 1, F.sqrt(acc["m2"] / (n - 1))).alias("sd"),
                F.array_min(vals).alias("min"),
                F.array_max(vals).alias("max"),
            ),
        ]
    return F.create_map(*entries)


def agrees(footer_value: Column, computed: Column) -> Column:
    return F.coalesce(
        F.abs(footer_value - computed) <= F.lit(ABS_TOL) + F.lit(REL_TOL) * F.abs(computed),
        F.lit(False),
    )


def header_census_columns(header: Column, layout: ReportLayout = DEFAULT_LAYOUT) -> dict[str, Column]:
    """missing, unknown, duplicated, reordered and standard for a header array."""
    known = F.array(*[F.lit(h) for h in layout.known_headers])
    present = F.filter(known, lambda h: F.array_contains(header, h))
    positions = F.transform(present, lambda h: F.array_position(header, h))
    return {
        "missing": F.filter(known, lambda h: ~F.array_contains(header, h)),
        "unknown": F.filter(header, lambda h: ~F.array_contains(known, h)),
        "duplicated": F.filter(known, lambda h: F.size(F.filter(header, lambda x: x == h)) > 1),
        "reordered": positions != F.array_sort(positions),
        "standard": header == known,
    }


def first_timestamp_cell(layout: ReportLayout = DEFAULT_LAYOUT) -> Column:
    ts_col = layout.of_kind(TIMESTAMP)[0].column
    return F.get(F.filter("bound_rows", lambda r: r[ts_col] != ""), 0)[ts_col]


def ambiguous_first_date(first_value: Column) -> tuple[Column, Column, Column]:
    """(is_ambiguous, day_first, month_first) for a file's first timestamp cell.

    Ambiguous: a ``d/M/yyyy H:m:s`` cell whose first two fields are both
    between 1 and 12 and differ, so day-first and month-first name different
    days.
    """
    cand = tsf.candidates(first_value)
    a = F.regexp_extract(first_value, tsf.SLASH, 1).try_cast("int")
    b = F.regexp_extract(first_value, tsf.SLASH, 2).try_cast("int")
    fits = (cand["precision"] == tsf.SECONDS) & cand[tsf.DAY_FIRST].isNotNull()
    both = a.between(1, 12) & b.between(1, 12) & (a != b)
    return F.coalesce(fits & both, F.lit(False)), cand[tsf.DAY_FIRST], cand[tsf.MONTH_FIRST]

