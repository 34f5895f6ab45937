"""Binding columns by header and converting them to typed specimen values.

Headers are looked up once per file (``array_position`` gives the first of
duplicated headers, 0 when absent), then every kept row reads its cells by
those positions.  The typed rows stay inside the file's row as an array of
structs, so the file-level checks and the exploded output read the same
values without a second parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.functions import numbers as nf
from strainline.functions import timestamps as tsf
from strainline.functions.once import once
from strainline.layout import (
    DEFAULT_LAYOUT,
    NUMBER,
    SAMPLE,
    TEXT,
    TIMESTAMP,
    ReportLayout,
)


def _pos_col(column: str) -> str:
    return f"_pos_{column}"


def header_positions(df: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Add one 1-based position column per known header (0 when absent)."""
    return df.withColumns(
        {
            _pos_col(c.column): F.array_position("header", c.header).cast("int")
            for c in layout.columns
        }
    )


def bound_cell(row_cells: Column, column: str) -> Column:
    """The row's cell under the column's header, '' when the header is absent."""
    return F.coalesce(F.get(row_cells, F.col(_pos_col(column)) - 1), F.lit(""))


def bind(df: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Add ``bound_rows``: array<struct<row_index, <16 text columns>>>."""
    df = header_positions(df, layout)
    bound = F.transform(
        "kept_rows",
        lambda r: F.struct(
            r["row_index"].alias("row_index"),
            *[bound_cell(r["cells"], c.column).alias(c.column) for c in layout.columns],
        ),
    )
    return df.withColumn("bound_rows", bound)


def _readings(cell: Column, layout: ReportLayout) -> Column:
    """A timestamp cell's text with its strict and its inferred reading."""

    def read(cand: Column) -> Column:
        strict, bad = tsf.strict_from_candidates(cand, cell)
        inferred = tsf.inferred_from_candidates(cand, F.col("ts_format"), layout.day_first)
        return F.struct(cell.alias("text"), strict.alias("strict"), bad.alias("bad"), inferred.alias("inferred"))

    return once(tsf.candidates(cell), read)


def _typed_row(r: Column, layout: ReportLayout) -> Column:
    """A bound row with converted cells and, in ``ts``, each reading of its timestamp."""
    fields = [r["row_index"].alias("row_index")]
    for c in layout.columns:
        cell = r[c.column]
        if c.kind == SAMPLE:
            sample, non_integer = nf.to_sample(cell)
            fields += [sample.alias(c.column), non_integer.alias("non_integer")]
        elif c.kind == NUMBER:
            fields.append(nf.to_double(cell).alias(c.column))
        elif c.kind == TIMESTAMP:
            fields.append(_readings(cell, layout).alias("ts"))
        elif c.kind == TEXT:
            fields.append(cell.alias(c.column))
    return F.struct(*fields)


def typed(df: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Add ``typed_rows`` with both timestamp readings, plus file-level facts.

    Per row: sample, non_integer, measurements, text fields and ``ts`` with the
    fields text, strict, bad and inferred.  Per file: ``ts_format`` (the
    inferred format code) and ``missing_text``.
    """
    ts_col = layout.of_kind(TIMESTAMP)[0].column
    first = F.get(F.filter("bound_rows", lambda r: r[ts_col] != ""), 0)[ts_col]
    df = df.withColumn(
        "ts_format",
        once(first, lambda cell: once(tsf.candidates(cell), lambda cand: tsf.file_format(cand, layout.day_first))),
    )
    required = F.array(*[F.lit(h) for h in layout.required_text_headers])
    return df.withColumn("typed_rows", F.transform("bound_rows", lambda r: _typed_row(r, layout))).withColumn(
        "missing_text", F.size(F.array_except(required, F.col("header"))) > 0
    )


def specimen_struct(t: Column, mode: str, layout: ReportLayout = DEFAULT_LAYOUT) -> Column:
    """A typed row as the sixteen result columns, timestamp by ``mode``."""
    ts = t["ts"]["strict"] if mode == "strict" else t["ts"]["inferred"]
    return F.struct(
        *[(ts if c.kind == TIMESTAMP else t[c.column]).alias(c.column) for c in layout.columns]
    )
