"""A slow, obvious, single-file model of report extraction, for tests only.

It reads one report character by character with plain Python and applies
the rules directly, so the Spark plan can be compared with it file by file.
"""

from __future__ import annotations

import datetime as dt
import re

HEADERS = [
    ("Sample", "sample", "sample"),
    ("Young's Modulus (MPa)", "youngs_modulus_mpa", "number"),
    ("Offset Yield (MPa)", "offset_yield_mpa", "number"),
    ("Max Load (N) (N)", "max_load_n", "number"),
    ("Max Stress (MPa) (MPa)", "max_stress_mpa", "number"),
    ("Break (%)", "break_pct", "number"),
    ("Toughness (MPa)", "toughness_mpa", "number"),
    ("Timestamp - Start ", "timestamp_start", "timestamp"),
    ("Pellet ID (Prompt For Value - Before Test)", "pellet_id", "text"),
    ("Extrusion ID (Prompt For Value - Before Test)", "extrusion_id", "text"),
    ("Test Direction (Prompt For Value - Before Test)", "test_direction", "text"),
    ("Sample Number  (Prompt For Value - Before Test)", "sample_number", "text"),
    ("Sample Thickness (mm) (Prompt For Value - Before Test)", "sample_thickness_mm", "number"),
    ("Relative Humidity (%) (Prompt For Value - Before Test)", "relative_humidity_pct", "number"),
    ("Notes (Prompt For Value - After Test)", "notes", "text"),
    ("User Initials (Prompt For Value - After Test)", "user_initials", "text"),
]
LABELS = {"mean", "sd", "min", "max"}
ASCII_WS = " \t\n\x0b\f\r"
NUM = re.compile(r"[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:inf(?:inity)?))", re.ASCII)
WS = r"[\s\x1c-\x1f]+"
SLASH = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{4})(?:" + WS + r"(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?")
ISO = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})(?:(?:" + WS + r"|T)(\d{1,2}):(\d{1,2})(?::(\d{1,2}))?)?")


def read_records(body: str):
    """(records, unclosed) with the quoting rules; skips empty/space-only records."""
    text = body + "\n"
    i, n = 0, len(text)
    records = []
    while i < n:
        start = i
        cells = []
        while True:
            if i < n and text[i] == '"':
                j = i + 1
                val = []
                closed = False
                while j < n:
                    if text[j] == '"':
                        if j + 1 < n and text[j + 1] == '"':
                            val.append('"')
                            j += 2
                            continue
                        closed = True
                        j += 1
                        break
                    val.append(text[j])
                    j += 1
                if not closed:
                    return records, True
                while j < n and text[j] not in ",\n":
                    val.append(text[j])
                    j += 1
                cells.append("".join(val))
                i = j
            else:
                j = i
                while j < n and text[j] not in ",\n":
                    j += 1
                cells.append(text[i:j])
                i = j
            if i < n and text[i] == ",":
                i += 1
                continue
            i += 1  # the newline
            break
        raw = text[start : i - 1]
        if raw.strip(" \t") == "":
            continue
        records.append(cells)
    return records, False


def number(cell: str):
    s = cell.strip(ASCII_WS)
    if NUM.fullmatch(s) and s == cell.strip(ASCII_WS):
        return float(s)
    return None


def sample_of(cell: str):
    d = number(cell)
    if d is None:
        return None, False
    s = cell.strip(ASCII_WS)
    if re.fullmatch(r"[+-]?\d+", s):
        v = int(s)
        ok = -(2**63) <= v < 2**63
        return (v, False) if ok else (None, True)
    if d != d or d in (float("inf"), float("-inf")) or d != int(d) or not (-(2.0**63) <= d < 2.0**63):
        return None, True
    return int(d), False


def _mk(y, mo, d, h=0, mi=0, s=0):
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0))
    except ValueError:
        return None


def readings(cell: str):
    """(precision, month_first, day_first, iso) of a timestamp cell."""
    m = SLASH.fullmatch(cell)
    if m:
        a, b, y, h, mi, s = m.groups()
        p = "s" if s is not None else ("m" if h is not None else "d")
        return p, _mk(y, a, b, h, mi, s), _mk(y, b, a, h, mi, s), None
    m = ISO.fullmatch(cell)
    if m:
        y, mo, d, h, mi, s = m.groups()
        p = "s" if s is not None else ("m" if h is not None else "d")
        return p, None, None, _mk(y, mo, d, h, mi, s)
    return None, None, None, None


def strict_ts(cell: str):
    if cell == "":
        return None, False
    p, _, dm, _ = readings(cell)
    v = dm if p == "s" else None
    return v, v is None


def inferred_ts(cells):
    first = next((c for c in cells if c != ""), None)
    fmt = None
    if first is not None:
        p, md, dm, iso = readings(first)
        for order, v in (("md", md), ("dm", dm), ("iso", iso)):
            if v is not None:
                fmt = (order, p)
                break
    out = []
    for c in cells:
        p, md, dm, iso = readings(c)
        by = {"md": md, "dm": dm, "iso": iso}
        if fmt is None:
            out.append(md or dm or iso)
        else:
            out.append(by[fmt[0]] if p == fmt[1] else None)
    return out


def extract(content: bytes):
    """dict(strict_reason, inferred_reason, rows_strict, rows_inferred, ...)."""
    text = content.decode("utf-8", errors="replace")
    lines = text.splitlines()
    res = {"n_lines": len(lines)}
    if len(lines) < 3:
        return dict(res, strict_reason="too_short", inferred_reason="too_short", rows_strict=[], rows_inferred=[])
    body = "\n".join(lines[1:])
    records, unclosed = read_records(body)
    header = records[0] if records else []
    rows = records[1:]
    if unclosed or not records or any(len(r) > len(header) for r in rows):
        return dict(res, strict_reason="malformed_csv", inferred_reason="malformed_csv", rows_strict=[], rows_inferred=[])
    rows = [r + [""] * (len(header) - len(r)) for r in rows]

    def fail(reason):
        return dict(res, strict_reason=reason, inferred_reason=reason, rows_strict=[], rows_inferred=[])

    if "Sample" not in header:
        return fail("missing_sample_column")
    sp = header.index("Sample")
    fp = next((i for i, r in enumerate(rows) if r[sp].strip().lower() in LABELS), None)
    if fp is None:
        return fail("footer_not_found")
    kept = []
    for i, r in enumerate(rows[:fp]):
        cells = ["" if re.fullmatch(r"[\s\x1c-\x1f]*", c) else c for c in r]
        if any(c != "" for c in cells):
            kept.append((i + 1, cells))
    if not kept:
        return fail("no_data_rows")
    bound = []
    for idx, cells in kept:
        b = {"row_index": idx}
        for h, col, _ in HEADERS:
            b[col] = cells[header.index(h)] if h in header else ""
        bound.append(b)
    typed = []
    inf = inferred_ts([b["timestamp_start"] for b in bound])
    for b, ti in zip(bound, inf):
        t = {"row_index": b["row_index"]}
        for _, col, kind in HEADERS:
            if kind == "sample":
                t["sample"], t["non_integer"] = sample_of(b[col])
            elif kind == "number":
                t[col] = number(b[col])
            elif kind == "text":
                t[col] = b[col]
        t["ts_strict"], t["ts_bad"] = strict_ts(b["timestamp_start"])
        t["ts_inferred"] = ti
        t["ts_text"] = b["timestamp_start"]
        typed.append(t)
    missing_text = any(h not in header for h, _, k in HEADERS if k == "text")
    res["typed"] = typed

    def reason(strict):
        if any(t["non_integer"] for t in typed):
            return "non_integer_sample"
        if strict and any(t["ts_bad"] for t in typed):
            return "bad_timestamp"
        if missing_text:
            return "missing_text_column"
        if not any(t["sample"] is not None for t in typed):
            return "no_valid_samples"
        return None

    out = dict(res, strict_reason=reason(True), inferred_reason=reason(False))
    for mode, key in (("strict", "ts_strict"), ("inferred", "ts_inferred")):
        r = out[mode + "_reason"]
        rows_out = []
        if r is None:
            for t in typed:
                if t["sample"] is None:
                    continue
                row = {col: t.get(col) for _, col, _ in HEADERS}
                row["timestamp_start"] = t[key]
                rows_out.append(row)
        out["rows_" + mode] = rows_out
    return out
