"""The summary-report layout, described as data.

A tensile tester exports one CSV summary per test run: a title line, a header
line, one row per specimen and a statistics footer whose ``Sample`` cell reads
Mean, SD, Min or Max.  Columns are bound by their exact header text, so the
layout below lists each source header verbatim, odd spaces included.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

SAMPLE = "sample"
NUMBER = "number"
TIMESTAMP = "timestamp"
TEXT = "text"


@dataclass(frozen=True)
class ColumnSpec:
    header: str
    column: str
    kind: str


# The sixteen source headers the instrument writes and the result column each
# one fills.  Note the trailing space after "Timestamp - Start" and the two
# spaces after "Sample Number"; both are part of the header text.
DEFAULT_COLUMNS = (
    ColumnSpec("Sample", "sample", SAMPLE),
    ColumnSpec("Young's Modulus (MPa)", "youngs_modulus_mpa", NUMBER),
    ColumnSpec("Offset Yield (MPa)", "offset_yield_mpa", NUMBER),
    ColumnSpec("Max Load (N) (N)", "max_load_n", NUMBER),
    ColumnSpec("Max Stress (MPa) (MPa)", "max_stress_mpa", NUMBER),
    ColumnSpec("Break (%)", "break_pct", NUMBER),
    ColumnSpec("Toughness (MPa)", "toughness_mpa", NUMBER),
    ColumnSpec("Timestamp - Start ", "timestamp_start", TIMESTAMP),
    ColumnSpec("Pellet ID (Prompt For Value - Before Test)", "pellet_id", TEXT),
    ColumnSpec("Extrusion ID (Prompt For Value - Before Test)", "extrusion_id", TEXT),
    ColumnSpec("Test Direction (Prompt For Value - Before Test)", "test_direction", TEXT),
    ColumnSpec("Sample Number  (Prompt For Value - Before Test)", "sample_number", TEXT),
    ColumnSpec("Sample Thickness (mm) (Prompt For Value - Before Test)", "sample_thickness_mm", NUMBER),
    ColumnSpec("Relative Humidity (%) (Prompt For Value - Before Test)", "relative_humidity_pct", NUMBER),
    ColumnSpec("Notes (Prompt For Value - After Test)", "notes", TEXT),
    ColumnSpec("User Initials (Prompt For Value - After Test)", "user_initials", TEXT),
)

# Labels of the statistics footer rows, compared after trimming and lower-casing.
FOOTER_LABELS = ("mean", "sd", "min", "max")

# The six tensile measurements, in results-table order.
MEASUREMENTS = (
    "youngs_modulus_mpa",
    "offset_yield_mpa",
    "max_load_n",
    "max_stress_mpa",
    "break_pct",
    "toughness_mpa",
)


@dataclass(frozen=True)
class ReportLayout:
    """Where things sit in a summary report and how its columns bind."""

    columns: tuple[ColumnSpec, ...] = DEFAULT_COLUMNS
    key_header: str = "Sample"
    footer_labels: tuple[str, ...] = FOOTER_LABELS
    title_lines: int = 1
    min_lines: int = 3
    measurements: tuple[str, ...] = field(default=MEASUREMENTS)
    #: Whether inferred slash dates are tried day-first before month-first.
    day_first: bool = False

    def spec(self, column: str) -> ColumnSpec:
        for c in self.columns:
            if c.column == column:
                return c
        raise KeyError(column)

    def of_kind(self, kind: str) -> tuple[ColumnSpec, ...]:
        return tuple(c for c in self.columns if c.kind == kind)

    @property
    def known_headers(self) -> list[str]:
        return [c.header for c in self.columns]

    @property
    def required_text_headers(self) -> list[str]:
        return [c.header for c in self.of_kind(TEXT)]


DEFAULT_LAYOUT = ReportLayout()
DAY_FIRST_LAYOUT = ReportLayout(day_first=True)

# The results table: sixteen bound columns, then lineage.
RESULT_COLUMNS = [c.column for c in DEFAULT_COLUMNS] + ["source_file", "processed_at"]

_RESULT_TYPES = {
    SAMPLE: T.LongType(),
    NUMBER: T.DoubleType(),
    TIMESTAMP: T.TimestampNTZType(),
    TEXT: T.StringType(),
}

RESULT_SCHEMA = T.StructType(
    [T.StructField(c.column, _RESULT_TYPES[c.kind]) for c in DEFAULT_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)

# Rejection reasons, in the order the checks run; the first that holds wins.
REASONS = (
    "too_short",
    "malformed_csv",
    "missing_sample_column",
    "footer_not_found",
    "no_data_rows",
    "non_integer_sample",
    "bad_timestamp",
    "missing_text_column",
    "no_valid_samples",
)

STRICT = "strict"
INFERRED = "inferred"
