"""Quoted comma-separated records as Spark column expressions.

A report body is read into ``array<array<string>>`` without leaving the JVM:
records are cut with one anchored regular expression, cells with another.
A cell starting with a double quote runs to its closing quote and may hold
commas and line feeds; a doubled quote inside stands for one; text after the
closing quote is appended.  All cells stay text.  Text without any quote is
split at its line feeds and commas, which gives the same cells for far less work.

An unclosed quote cannot be cut as a quoted field, so the cell is returned
as NULL; callers treat a NULL cell as a malformed file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted run with optional trailing text, or plain text.  The
# quoted run is written unrolled ("[^"]*(""[^"]*)*") so the matcher loops
# once per doubled quote, not once per character run, keeping its stack shallow.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,\n]*+|[^,\n]*+)'

# One record, anchored at the end of the previous one; the text must end in \n.
RECORD = r"\G(" + FIELD + r"(?:," + FIELD + r")*+)\n"

# One cell of a record, anchored; the record must end in a comma.
CELL = r"\G(" + FIELD + r"),"

# A quoted cell: the quoted part, then whatever follows the closing quote.
QUOTED = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)\z'

# Records holding nothing but spaces and tabs are skipped, like empty ones.
SKIPPED_RECORD = r"^[ \t]*\z"


def split_records(text: Column) -> Column:
    """Text to its records, skipping empty and space-only ones."""
    quoted = F.regexp_extract_all(F.concat(text, F.lit("\n")), F.lit(RECORD), 1)
    recs = F.when(F.contains(text, F.lit('"')), quoted).otherwise(F.split(text, "\n", -1))
    return F.filter(recs, lambda r: ~r.rlike(SKIPPED_RECORD))


def unquote(cell: Column) -> Column:
    """Cell text as written; NULL marks a quote that never closes."""
    return F.when(~cell.startswith('"'), cell).when(
        cell.rlike(QUOTED),
        F.concat(
            F.replace(F.regexp_extract(cell, QUOTED, 1), F.lit('""'), F.lit('"')),
            F.regexp_extract(cell, QUOTED, 2),
        ),
    )


def split_cells(record: Column) -> Column:
    """One record to its unquoted cells."""
    quoted = F.transform(F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(CELL), 1), unquote)
    return F.when(F.contains(record, F.lit('"')), quoted).otherwise(F.split(record, ",", -1))


def read_table(text: Column) -> Column:
    """Text to ``array<array<string>>``: every record as its cells."""
    return F.transform(split_records(text), split_cells)
