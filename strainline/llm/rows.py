"""Telling rows apart where ids may repeat or be null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.workspace import staged


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` as a written table with a number of its own for each row, and that column's name.

    The numbers are written with the rows, so they stay the same when a task
    is run again.
    """
    number = free_name(docs, "_row_number")
    return staged(docs.withColumn(number, F.monotonically_increasing_id()), "documents"), number
