"""URL filters: the longest allow or block rule over a host and path decides.

A rule such as ``net/fr/`` fits the host ``net``, all its subdomains, and paths
that start with ``/fr/``.  With the labels of a host reversed and each ended by
a zero character (``www.example.net`` becomes ``net0example0www0``), the hosts
under a rule are exactly those whose key starts with the rule's, one interval of the
sorted keys, and two such intervals are either apart or nested.

URLs and rules are range-partitioned on these keys, followed by the path, and
each partition is swept in order: a stack holds the rules whose interval is
open, outermost first, and a URL is compared with those alone.  A rule is sent
only to the ranges that its interval overlaps.  A key that fills several
ranges is dealt over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Keys looked at for each range when its bounds are chosen; they affect balance, not results.
SAMPLE_PER_RANGE = 30
_END_OF_LABEL, _AFTER_LABELS = "\x00", "\x01"  # the two smallest characters


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host in reverse order, each with an end mark; empty for an empty host."""
    return F.when(host == "", "").otherwise(
        F.concat(F.array_join(F.reverse(F.split(host, r"\.")), _END_OF_LABEL), F.lit(_END_OF_LABEL))
    )


def url_verdicts(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with the columns host, path, rule and verdict.

    ``rules`` has the string columns host, path (from its ``/`` on) and
    verdict.  Of the rules that fit, the one with the longest host and path
    together wins, then the one with the longer host, then the smaller
    verdict.  Without a fitting rule, ``rule`` is null and ``verdict`` is
    ``default``; so it is for null and malformed URLs, whose host and path are
    empty.  Every row gets its own verdict, repeated rows too.  Columns of
    ``urls`` with one of the four names are replaced.
    """
    spark = urls.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    rows = urls.select(
        F.struct(F.lit(None).cast("int"), *(F.col(f"`{c}`") for c in others)).alias("given"),
        url_host(F.col(f"`{url}`")).alias("host"),
        url_path(F.col(f"`{url}`")).alias("path"),
    )
    rows = rows.withColumn("key", F.concat(host_key(F.col("host")), "path"))
    bounds = range_bounds(rows.select("key"), ranges)

    lowest = lambda keys: np.searchsorted(bounds, keys.to_numpy(object), "left")
    highest = lambda keys: np.searchsorted(bounds, keys.to_numpy(object), "right")

    def url_range(keys: pd.Series, spread: pd.Series) -> pd.Series:
        low = lowest(keys)
        return pd.Series(low + spread.to_numpy() % (highest(keys) - low + 1), dtype="int32")

    def rule_ranges(keys: pd.Series) -> pd.Series:
        after = keys.str.removesuffix(_END_OF_LABEL) + _AFTER_LABELS
        ends = np.where(keys == "", len(bounds), highest(after))
        return pd.Series([list(range(a, b + 1)) for a, b in zip(lowest(keys), ends)])

    fixed = rules.select(
        host_key(F.lower("host")).alias("at"),
        F.concat("host", "path").alias("rule"),
        F.col("path").alias("path"),
        F.length("host").alias("host_length"),
        "verdict",
    )
    events = rows.withColumn(
        "range", F.pandas_udf(url_range, "int")("key", F.abs(F.hash(F.monotonically_increasing_id())))
    ).withColumn("is_url", F.lit(1)).withColumnRenamed("key", "at").unionByName(
        fixed.select(
            F.explode(F.pandas_udf(rule_ranges, "array<int>")("at")).alias("range"),
            F.lit(0).alias("is_url"),
            "at",
            "path",
            F.struct("rule", "path", "host_length", "verdict").alias("about"),
        ),
        allowMissingColumns=True,
    )
    kept = ["given", "host", "path"]
    schema = rows.select(kept).schema.add("rule", "string").add("verdict", "string")

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, active = None, []
        for batch in batches:
            found = []
            events = (batch.column(name).to_pylist() for name in ("range", "is_url", "at", "path", "about"))
            for number, is_url, where, path, rule in zip(*events):
                if number != here:
                    here, active = number, []
                while active and not where.startswith(active[-1][0]):
                    active.pop()
                if is_url:
                    found.append(longest([r for _, r in active if path.startswith(r["path"])]))
                else:
                    active.append((where, rule))
            urls = batch.filter(pc.equal(batch.column("is_url"), 1)).select(kept)
            answers = [[r and r["rule"] for r in found], [r["verdict"] if r else default for r in found]]
            yield pa.RecordBatch.from_arrays(
                [*urls.columns, *(pa.array(x, pa.string()) for x in answers)], [*kept, "rule", "verdict"]
            )

    judged = (
        events.repartitionById(len(bounds) + 1, F.col("range"))
        .sortWithinPartitions("range", "at", "is_url")
        .mapInArrow(sweep, schema)
    )
    return judged.select(*(F.col(f"given.`{c}`") for c in others), "host", "path", "rule", "verdict")


def longest(rules: list) -> dict | None:
    """The rule that wins among those that fit a URL."""
    return min(rules, key=lambda r: (-len(r["rule"]), -r["host_length"], r["verdict"]), default=None)


def range_bounds(keys: DataFrame, ranges: int) -> np.ndarray:
    """Sorted keys that cut the rows into ranges of about equal size; a frequent key may repeat."""
    wanted = SAMPLE_PER_RANGE * ranges
    # Twice as many as needed are drawn, so that tasks send no more than that between them.
    drawn = keys.sample(min(1.0, 2 * wanted / max(keys.count(), 1)), seed=7)
    picked = drawn.orderBy(F.rand(7)).limit(wanted).toPandas().iloc[:, 0]
    return picked.sort_values().to_numpy(object)[SAMPLE_PER_RANGE::SAMPLE_PER_RANGE]
