"""Reports to raw rows, one DataFrame row per file.

Every step here is a column expression over a file's own arrays, so the order
of rows inside a file, its own header and all-or-nothing acceptance need no
window, join or shuffle: extraction is a single narrow stage whose parallelism
comes from the number of files.  The same transforms run on a stream.

Stages, each adding columns to a frame of ``(bucket, source_file, content)``:

``decode``      text
``lines``       lines, n_lines
``skip_title``  body
``cells``       header, raw_rows, malformed
``footer``      sample_pos, footer_flags, footer_position
``body_rows``   kept_rows: array<struct<row_index, cells>> of non-blank rows
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.functions import csv as csvf
from strainline.functions import text as tf
from strainline.layout import DEFAULT_LAYOUT, ReportLayout


def decode(files: DataFrame) -> DataFrame:
    """Add ``text``: the content decoded as UTF-8 with U+FFFD for bad bytes."""
    return files.withColumn("text", tf.decode_utf8(F.col("content")))


def lines(df: DataFrame) -> DataFrame:
    """Add ``lines`` and ``n_lines``: physical lines on every line boundary."""
    return df.withColumn("lines", tf.split_physical_lines(F.col("text"))).withColumn(
        "n_lines", F.size("lines")
    )


def skip_title(df: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Add ``body``: lines after the title, rejoined with LF."""
    start = layout.title_lines + 1
    n = F.greatest(F.col("n_lines") - F.lit(layout.title_lines), F.lit(0))
    return df.withColumn("body", F.array_join(F.slice("lines", start, n), "\n"))


def cells(df: DataFrame) -> DataFrame:
    """Add ``header``, ``raw_rows`` (padded to header width) and ``malformed``.

    A file is malformed when it has no header, a quote never closes, or any
    row, even after the footer, is wider than the header.
    """
    table = df.withColumn("_table", csvf.read_table(F.col("body")))
    header = F.get(F.col("_table"), 0)
    width = F.size(header)
    rows = F.slice("_table", 2, F.greatest(F.size("_table") - 1, F.lit(0)))
    malformed = (
        (F.size("_table") == 0)
        | F.contains("body", F.lit('"')) & F.exists("_table", lambda r: F.exists(r, lambda c: c.isNull()))
        | F.exists(rows, lambda r: F.size(r) > width)
    )
    padded = F.transform(
        rows,
        lambda r: F.concat(r, F.array_repeat(F.lit(""), F.greatest(width - F.size(r), F.lit(0)))),
    )
    padded = F.when(F.exists(rows, lambda r: F.size(r) < width), padded).otherwise(rows)
    return table.select(
        "*",
        F.coalesce(header, F.array().cast("array<string>")).alias("header"),
        padded.alias("raw_rows"),
        malformed.alias("malformed"),
    ).drop("_table")


def is_footer_cell(cell: Column, layout: ReportLayout = DEFAULT_LAYOUT) -> Column:
    return F.coalesce(tf.normalised_label(cell).isin(*layout.footer_labels), F.lit(False))


def footer(df: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Add ``sample_pos`` (1-based, 0 if absent), ``footer_flags`` and ``footer_position``."""
    pos = F.array_position("header", layout.key_header).cast("int")
    out = df.withColumn("sample_pos", pos)
    flags = F.transform(
        "raw_rows", lambda r: is_footer_cell(F.get(r, F.col("sample_pos") - 1), layout)
    )
    out = out.withColumn("footer_flags", flags)
    return out.withColumn(
        "footer_position", F.array_position("footer_flags", True).cast("int")
    )


def kept_rows(drop_blank: bool = True) -> Column:
    """Rows before the first footer row as ``struct<row_index, cells>``, cells blanked.

    ``row_index`` is 1-based among the file's raw rows.  With ``drop_blank``,
    rows whose cells are all '' are left out, unmapped columns included.
    """
    n = F.greatest(F.col("footer_position") - 1, F.lit(0))
    indexed = F.transform(
        F.slice("raw_rows", 1, n),
        lambda r, i: F.struct(
            (i + 1).cast("int").alias("row_index"),
            F.transform(r, tf.blank_to_empty).alias("cells"),
        ),
    )
    if drop_blank:
        return F.filter(indexed, lambda s: F.exists(s["cells"], lambda c: c != ""))
    return indexed


def body_rows(df: DataFrame) -> DataFrame:
    """Add ``kept_rows``: non-blank rows before the first footer row."""
    return df.withColumn("kept_rows", kept_rows())


def explode_rows(df: DataFrame, array: Column, marker: str, *cols) -> DataFrame:
    """``cols`` plus the fields of each element of ``array``, one output row per element.

    ``marker`` names a field that is never NULL in a real element.  A plain
    ``inline`` would let the optimizer infer ``size(array) > 0`` and push that
    predicate below the projections, copying the whole parse into it; with
    ``inline_outer`` and a filter on a generated field, every expression is
    computed once.
    """
    return df.select(*cols, F.inline_outer(array)).filter(F.col(marker).isNotNull())


def keep_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` holds, without a ``Filter`` over derived columns.

    A filter on a column derived from the parse would be pushed below the
    projections that compute it, copying the whole expression tree into the
    filter.  Each kept row is generated from a conditional one-element array
    instead (see :func:`explode_rows`).
    """
    packed = F.struct(F.lit(True).alias("_keep"), *[F.col(f"`{c}`") for c in df.columns])
    return explode_rows(df, F.when(cond, F.array(packed)), "_keep").drop("_keep")


def structure(files: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """All structural stages in order."""
    return (
        files.transform(decode)
        .transform(lines)
        .transform(skip_title, layout)
        .transform(cells)
        .transform(footer, layout)
        .transform(body_rows)
    )
