"""Accepting or rejecting each report as a whole.

The checks run in a fixed order and the first that holds names the reason.
They are column expressions over the file's own row, so one bad file never
fails a task or touches another file, and every expression is safe on a
file an earlier check has already rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.layout import DEFAULT_LAYOUT, INFERRED, STRICT, ReportLayout


def too_short(layout: ReportLayout = DEFAULT_LAYOUT) -> Column:
    return F.col("n_lines") < layout.min_lines


def missing_sample_column() -> Column:
    return F.col("sample_pos") == 0


def footer_not_found() -> Column:
    return F.col("footer_position") == 0


def no_data_rows() -> Column:
    return F.size("kept_rows") == 0


def non_integer_sample() -> Column:
    return F.exists("typed_rows", lambda t: t["non_integer"])


def bad_timestamp() -> Column:
    return F.exists("typed_rows", lambda t: t["ts"]["bad"])


def no_valid_samples() -> Column:
    return ~F.exists("typed_rows", lambda t: t["sample"].isNotNull())


def reason(mode: str, layout: ReportLayout = DEFAULT_LAYOUT) -> Column:
    """The first failing check in order, NULL when the file is accepted.

    ``bad_timestamp`` applies only in strict mode; the inferred rule never
    rejects a file for its timestamps.
    """
    r = (
        F.when(too_short(layout), "too_short")
        .when(F.col("malformed"), "malformed_csv")
        .when(missing_sample_column(), "missing_sample_column")
        .when(footer_not_found(), "footer_not_found")
        .when(no_data_rows(), "no_data_rows")
        .when(non_integer_sample(), "non_integer_sample")
    )
    if mode == STRICT:
        r = r.when(bad_timestamp(), "bad_timestamp")
    return r.when(F.col("missing_text"), "missing_text_column").when(
        no_valid_samples(), "no_valid_samples"
    )


def accepted_rows(reason_col: Column) -> Column:
    """Rows with a numeric sample in an accepted file, else 0."""
    n = F.size(F.filter("typed_rows", lambda t: t["sample"].isNotNull())).cast("long")
    return F.when(reason_col.isNull(), n).otherwise(F.lit(0).cast("long"))


def verdicts(df: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Add strict and inferred reasons and accepted row counts."""
    return df.withColumns(
        {
            "strict_reason": reason(STRICT, layout),
            "inferred_reason": reason(INFERRED, layout),
        }
    ).withColumns(
        {
            "accepted_rows_strict": accepted_rows(F.col("strict_reason")),
            "accepted_rows_inferred": accepted_rows(F.col("inferred_reason")),
        }
    )
