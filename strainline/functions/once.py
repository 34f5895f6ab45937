"""Using a computed value several times without computing it again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it.

    Inside a ``transform`` or ``filter``, Spark evaluates an expression anew at
    each place that names it.  The variable of a lambda function is computed
    once, so the value is passed through an array of one element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
