import datetime as dt
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from strainline.layout import DAY_FIRST_LAYOUT, RESULT_COLUMNS
from strainline.plans import extraction as ex
from tests import plain_reports as plain

HEADER = ",".join(h for h, _, _ in plain.HEADERS)

# A made-up report in the instrument's layout, used as the golden case.
GOLDEN = (
    "Summary table\n"
    + HEADER
    + "\n"
    + '1,400.5,10.2,30.1,20.4,55.0,8.1,03/04/2025 09:05:07,P-01,E-01,MD,007,0.05,48,"slipped, ""regripped""",AB\n'
    + "2,n/a,10.8,31.9,21.0,57.0,8.5,13/04/2025 09:10:00,P-01,E-01,TD,008,0.05,,NA,AB\n"
    + ", ,,,,,,,,,,,,,,\n"
    + "void,1,1,1,1,1,1,,P-01,E-01,MD,009,0.05,48,,AB\n"
    + "3.0,410.5,,32.0,22.2,59.0,8.9,,P-02,E-01,MD,010,0.06,50, ,CD\n"
    + "Mean,405.5,10.5,31.3,21.2,57.0,8.5,,,,,,,,,\n"
    + "SD,7.1,0.4,1.1,0.9,2.0,0.4,,,,,,,,,\n"
    + "Min,400.5,10.2,30.1,20.4,55.0,8.1,,,,,,,,,\n"
    + "Max,410.5,10.8,32.0,22.2,59.0,8.9,,,,,,,,,\n"
)


def _files(spark, named):
    rows = [("b", name, bytearray(content)) for name, content in named.items()]
    return spark.createDataFrame(rows, "bucket string, source_file string, content binary")


def _verdicts(spark, named):
    parsed = ex.parse_reports(_files(spark, named))
    got = parsed.select("source_file", "strict_reason", "inferred_reason").collect()
    return {r.source_file: (r.strict_reason, r.inferred_reason) for r in got}


def _variant(old, new, count=1):
    assert old in GOLDEN
    return GOLDEN.replace(old, new, count)


def test_golden_report(spark):
    parsed = ex.parse_reports(_files(spark, {"in/golden.csv": GOLDEN.encode()}))
    strict = ex.specimens(parsed, "strict").orderBy("sample").collect()
    inferred = ex.specimens(parsed, "inferred").orderBy("sample").collect()
    assert [r.sample for r in strict] == [1, 2, 3]
    assert strict[0].youngs_modulus_mpa == 400.5 and strict[1].youngs_modulus_mpa is None
    assert strict[2].offset_yield_mpa is None
    assert [r.timestamp_start for r in strict] == [
        dt.datetime(2025, 4, 3, 9, 5, 7),
        dt.datetime(2025, 4, 13, 9, 10, 0),
        None,
    ]
    assert [r.timestamp_start for r in inferred] == [dt.datetime(2025, 3, 4, 9, 5, 7), None, None]
    assert [r.sample_number for r in strict] == ["007", "008", "010"]
    assert [r.notes for r in strict] == ['slipped, "regripped"', "NA", ""]
    assert strict[0].source_file == "in/golden.csv"
    assert len({r.processed_at for r in strict}) == 1


def test_file_variants_get_their_reasons(spark):
    header_cells = HEADER.split(",")
    one_space = HEADER.replace("Sample Number  (", "Sample Number (")
    variants = {
        "empty.csv": "",
        "title_header.csv": "Summary table\n" + HEADER + "\n",
        "wide_row.csv": _variant(",NA,AB\n", ",NA,AB,extra\n"),
        "wide_max.csv": _variant("Max,410.5,10.8,32.0,22.2,59.0,8.9,,,,,,,,,", "Max,410.5,10.8,32.0,22.2,59.0,8.9,,,,,,,,,,x"),
        "unclosed.csv": GOLDEN + '"never closed\n',
        "lower_sample.csv": _variant("Sample,Young", "sample,Young"),
        "no_title.csv": GOLDEN.split("\n", 1)[1],
        "no_footer.csv": GOLDEN.split("Mean,")[0],
        "only_blank.csv": "Summary table\n" + HEADER + "\n, ,,,,,,,,,,,,,,\n" + GOLDEN.split("\n", 7)[7],
        "non_integer.csv": _variant("3.0,410.5", "3.5,410.5"),
        "soon.csv": _variant("void,1,1,1,1,1,1,,", "void,1,1,1,1,1,1,soon,"),
        "one_space.csv": GOLDEN.replace(HEADER, one_space),
        "only_void.csv": "Summary table\n" + HEADER + "\nvoid,1,1,1,1,1,1,,P-01,E-01,MD,009,0.05,48,,AB\n" + GOLDEN.split("\n", 7)[7],
        "no_break.csv": GOLDEN.replace("Break (%)", "Breaking"),
        "ts_no_space.csv": GOLDEN.replace("Timestamp - Start ,", "Timestamp - Start,"),
        "one_footer.csv": GOLDEN.split("Mean,")[0] + " mAx ,1,1,1,1,1,1,,,,,,,,,\n",
        "after_footer.csv": GOLDEN + "4,1,1,1,1,1,1,,P-01,E-01,MD,011,0.05,48,,AB\n",
        "crlf_bom.csv": "﻿" + GOLDEN.replace("\n", "\r\n"),
    }
    assert len(header_cells) == 16
    got = _verdicts(spark, {k: v.encode() for k, v in variants.items()})
    expect = {
        "empty.csv": ("too_short", "too_short"),
        "title_header.csv": ("too_short", "too_short"),
        "wide_row.csv": ("malformed_csv", "malformed_csv"),
        "wide_max.csv": ("malformed_csv", "malformed_csv"),
        "unclosed.csv": ("malformed_csv", "malformed_csv"),
        "lower_sample.csv": ("missing_sample_column", "missing_sample_column"),
        "no_title.csv": ("missing_sample_column", "missing_sample_column"),
        "no_footer.csv": ("footer_not_found", "footer_not_found"),
        "only_blank.csv": ("no_data_rows", "no_data_rows"),
        "non_integer.csv": ("non_integer_sample", "non_integer_sample"),
        "soon.csv": ("bad_timestamp", None),
        "one_space.csv": ("missing_text_column", "missing_text_column"),
        "only_void.csv": ("no_valid_samples", "no_valid_samples"),
        "no_break.csv": (None, None),
        "ts_no_space.csv": (None, None),
        "one_footer.csv": (None, None),
        "after_footer.csv": (None, None),
        "crlf_bom.csv": (None, None),
    }
    assert got == expect


def test_invalid_byte_and_quoted_crlf(spark):
    content = GOLDEN.replace('"slipped, ""regripped"""', '"line one\r\nline two \xff"').encode("latin-1")
    content = content.replace("ÿ".encode("latin-1"), b"\xff")
    parsed = ex.parse_reports(_files(spark, {"x.csv": content}))
    rows = ex.specimens(parsed, "strict").orderBy("sample").collect()
    assert rows[0].notes == "line one\nline two �"


@pytest.mark.parametrize(
    "cell, expected",
    [
        ("1e3", 1000.0), (" 1.5 ", 1.5), (".5", 0.5), ("+2", 2.0), ("inf", math.inf),
        ("Infinity", math.inf), ("-1", -1.0), ("", None), ("NaN", None), ("1,5", None),
        ("12 MPa", None), ("1d", None), ("1_000", None), ("n/a", None), ("#VALUE!", None),
        ("-", None), ("0x1p3", None),
    ],
)
def test_measurement_cells(spark, cell, expected):
    from strainline.functions.numbers import to_double

    got = spark.createDataFrame([(cell,)], "c string").select(to_double(F.col("c")).alias("v")).first().v
    assert got == expected


@pytest.mark.parametrize(
    "cell, sample, non_integer",
    [
        ("3", 3, False), ("3.0", 3, False), ("1e2", 100, False), ("-1", -1, False),
        ("3.5", None, True), ("inf", None, True), ("void", None, False), ("NaN", None, False),
        ("9223372036854775807", 9223372036854775807, False), ("9223372036854775808", None, True),
        ("", None, False),
    ],
)
def test_sample_cells(spark, cell, sample, non_integer):
    from strainline.functions.numbers import to_sample

    s, n = to_sample(F.col("c"))
    got = spark.createDataFrame([(cell,)], "c string").select(s.alias("s"), n.alias("n")).first()
    assert (got.s, got.n) == (sample, non_integer)


def _golden_with_times(times):
    lines = GOLDEN.split("\n")
    body = [lines[0], lines[1]]
    for i, t in enumerate(times, start=1):
        body.append(f"{i},1,1,1,1,1,1,{t},P,E,MD,00{i},0.1,50,,AB")
    body += lines[7:]
    return "\n".join(body)


@pytest.mark.parametrize(
    "times, strict, inferred",
    [
        (["03/04/2025 09:05:07", "13/04/2025 09:05:07"],
         [dt.datetime(2025, 4, 3, 9, 5, 7), dt.datetime(2025, 4, 13, 9, 5, 7)],
         [dt.datetime(2025, 3, 4, 9, 5, 7), None]),
        (["13/04/2025 09:05:07", "03/04/2025 09:05:07"],
         [dt.datetime(2025, 4, 13, 9, 5, 7), dt.datetime(2025, 4, 3, 9, 5, 7)],
         [dt.datetime(2025, 4, 13, 9, 5, 7), dt.datetime(2025, 4, 3, 9, 5, 7)]),
        (["", "3/4/2025 9:05:07"], [None, dt.datetime(2025, 4, 3, 9, 5, 7)],
         [None, dt.datetime(2025, 3, 4, 9, 5, 7)]),
        (["2025-04-03 09:05:07"], "bad", [dt.datetime(2025, 4, 3, 9, 5, 7)]),
        (["31/02/2025 00:00:00"], "bad", [None]),
        (["30/03/2025 01:30:00"], [dt.datetime(2025, 3, 30, 1, 30)], [dt.datetime(2025, 3, 30, 1, 30)]),
        (["03/04/2025 09:05:60"], "bad", [None]),
    ],
)
def test_timestamp_rules(spark, times, strict, inferred):
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        parsed = ex.parse_reports(_files(spark, {"t.csv": _golden_with_times(times).encode()}))
        inf = [r.timestamp_start for r in ex.specimens(parsed, "inferred").orderBy("sample").collect()]
        if strict == "bad":
            assert parsed.first().strict_reason == "bad_timestamp"
        else:
            got = [r.timestamp_start for r in ex.specimens(parsed, "strict").orderBy("sample").collect()]
            assert got == strict
        assert inf == inferred
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _norm(v):
    if isinstance(v, float) and math.isinf(v):
        return "inf" if v > 0 else "-inf"
    return v


def _compare_with_plain_model(spark, tables_dir):
    scanned = ex.scan_reports(spark, tables_dir).select("bucket", "source_file", "content").collect()
    verdicts = {
        (r.bucket, r.source_file): r
        for r in ex.file_verdicts(spark, tables_dir).collect()
    }
    rows = ex.extract_specimens_inferred(spark, tables_dir).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.source_file, []).append(tuple(_norm(r[c]) for c in RESULT_COLUMNS[:16]))
    assert len(verdicts) == len(scanned)
    expected_rows = {}
    for f in scanned:
        model = plain.extract(bytes(f.content))
        v = verdicts[(f.bucket, f.source_file)]
        assert (v.strict_reason, v.inferred_reason) == (
            model["strict_reason"],
            model["inferred_reason"],
        ), f.source_file
        assert v.accepted_rows_strict == len(model["rows_strict"])
        assert v.accepted_rows_inferred == len(model["rows_inferred"])
        if model["rows_inferred"]:
            expected_rows.setdefault(f.source_file, []).extend(
                tuple(_norm(r[c]) for c in RESULT_COLUMNS[:16]) for r in model["rows_inferred"]
            )
    assert {k: sorted(v, key=repr) for k, v in by_file.items()} == {
        k: sorted(v, key=repr) for k, v in expected_rows.items()
    }


def test_sf0001_matches_plain_model(spark, sf001):
    _compare_with_plain_model(spark, sf001)


def test_odd_tables_match_plain_model(spark, odd):
    _compare_with_plain_model(spark, odd)


def test_every_reason_occurs_at_sf001(spark, data_dir):
    got = {
        r.strict_reason
        for r in ex.file_verdicts(spark, os.path.join(data_dir, "sf0.01")).select("strict_reason").distinct().collect()
    }
    assert {"too_short", "malformed_csv", "missing_sample_column", "footer_not_found", "no_data_rows",
            "non_integer_sample", "bad_timestamp", "missing_text_column", "no_valid_samples"} <= got


@pytest.mark.parametrize(
    "first, read",
    [("03/04/2025 09:05:07", dt.datetime(2025, 4, 3, 9, 5, 7)), ("04/13/2025 09:05:07", dt.datetime(2025, 4, 13, 9, 5, 7))],
)
def test_day_first_layout_prefers_the_day(spark, first, read):
    files = _files(spark, {"t.csv": _golden_with_times([first]).encode()})
    assert ex.specimens(ex.parse_reports(files, DAY_FIRST_LAYOUT), "inferred").first().timestamp_start == read


def test_a_cell_is_cut_and_parsed_once(spark):
    from strainline.functions.numbers import to_sample
    from strainline.functions.timestamps import candidates

    plan = lambda column: spark.range(1).select(F.col("id").cast("string").alias("c")).select(column.alias("v"))._jdf.queryExecution().analyzed().toString()
    readings = plan(candidates(F.col("c")))
    assert readings.count("regexp_extract_all(") + readings.count("split(") == 1
    assert len(re.findall(r"try_cast\(c#\d+ as double\)", plan(to_sample(F.col("c"))[0]))) == 1


def test_rows_are_typed_in_one_pass(spark):
    parsed = ex.parse_reports(_files(spark, {"t.csv": GOLDEN.encode()}))
    assert "update_fields(" not in parsed._jdf.queryExecution().analyzed().toString()


def test_lines_and_cells_with_and_without_quotes(spark):
    from strainline.functions.csv import read_table
    from strainline.functions.text import split_physical_lines

    # Made-up texts: each kind of line end, then cells that are quoted, empty, missing or never closed.
    texts = ["", "\n", "a\r\nb\rc\n\r\n", "a\x0bb\x1dc\x85d\u2028e\r\r\n", "a\n\r"]
    lines = spark.createDataFrame([(t,) for t in texts], "t string").select(split_physical_lines(F.col("t"))).collect()
    assert [r[0] for r in lines] == [t.splitlines() for t in texts]

    tables = {
        "a,b,,\n \t\n\n1,2": [["a", "b", "", ""], ["1", "2"]],
        'a,"b,\n""c"" ",\n1,2"': [["a", 'b,\n"c" ', ""], ["1", '2"']],
        'a,"b\n1,2': [["a", None], ["1", "2"]],
        "": [],
    }
    cells = spark.createDataFrame([(t,) for t in tables], "t string").select(read_table(F.col("t"))).collect()
    assert [r[0] for r in cells] == list(tables.values())
