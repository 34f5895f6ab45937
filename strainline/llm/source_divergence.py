"""How far the sources of each language differ in the words that they use.

A translate table lower-cases A-Z and turns every byte that is no part of a
term into a space, so one pass and one split give a text's terms.  Each text is
counted on its own first; tasks add these counts up and send one row per
language, source and term, not one per word.

Frequencies are whole numbers in parts per billion, smoothed so that no term
has a frequency of zero, and a term's divergence between two of them is
``floor((p - q)^2 / (p + q))``.  Every step is integer arithmetic, so results
do not depend on the order in which rows are added.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainline.workspace import staged

MIN_DOCUMENTS = 10
TOP_TERMS = 10
PER_BILLION = 10**9


#: Bytes of a text that are split at once, and counts that a task holds before it sends them on.
_BYTES_AT_ONCE, _COUNTS_AT_ONCE = 1 << 20, 1 << 19
#: Terms whose frequencies are compared by one task at a time.
_TERMS_PER_BUCKET = 2048


def _term_byte(byte: int) -> int:
    if 0x41 <= byte <= 0x5A:
        return byte + 0x20
    return byte if 0x61 <= byte <= 0x7A or byte >= 0x80 else 0x20


#: Lower-cases A-Z, keeps a-z and all bytes beyond ASCII, and turns the rest into spaces.
TERM_BYTES = bytes(map(_term_byte, range(256)))


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each term occurs in a UTF-8 text; a long text is split piece by piece, between terms."""
    blanked, found, start = text.translate(TERM_BYTES), Counter(), 0
    while start < len(blanked):
        end = blanked.find(b" ", start + _BYTES_AT_ONCE)
        end = len(blanked) if end < 0 else end
        found.update(blanked[start:end].split())
        start = end
    return found


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, source, term, count, documents), added up over many texts; an empty term for each group."""
    groups: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def rows() -> pa.RecordBatch:
        columns = [[], [], [], [], []]
        for (lang, source), (counts, documents) in groups.items():
            for column, more in zip(columns, ([lang] * len(counts), [source] * len(counts), counts, counts.values(),
                                              map(documents.__getitem__, counts))):
                column.extend(more)
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
        groups.clear()
        return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "count", "documents"])

    held = 0
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            counts, documents = groups[lang, source]
            found = term_counts(text.as_py() or b"")
            found[b""] = 0
            before = len(counts)
            counts.update(found)
            documents.update(found.keys())
            held += len(counts) - before
            if held > _COUNTS_AT_ONCE:
                yield rows()
                held = 0
    if groups:
        yield rows()


def frequency(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """A smoothed frequency in parts per billion, rounded down and never 0."""
    count, total, terms = (F.col(c) if isinstance(c, str) else c for c in (count, total, terms))
    parts = F.lit(PER_BILLION).cast("decimal(12,0)") * (count + 2).cast("decimal(20,0)")
    return F.call_function("div", parts, (total + 2 * terms).cast("decimal(20,0)")) + 1


def _pair_sums(key: tuple, terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Divergence of each pair of sources, summed over one bucket of a language's terms."""
    lang, bucket = (part.as_py() for part in key)
    names = sources.column("source").to_pylist()
    order = sorted(range(len(names)), key=names.__getitem__)
    names = [names[k] for k in order]
    unseen = sources.column("unseen").to_numpy()[order]
    sums = np.zeros((len(names), len(names)), np.int64)
    if terms.num_rows:
        place = {name: k for k, name in enumerate(names)}
        column = np.fromiter(map(place.__getitem__, terms.column("source").to_pylist()), np.int64, terms.num_rows)
        _, row = np.unique(terms.column("term").to_numpy(zero_copy_only=False), return_inverse=True)
        seen = np.tile(unseen, (row.max() + 1, 1))
        seen[row, column] = terms.column("p").to_numpy()
        for k in range(len(names) - 1):
            p, q = seen[:, k, None], seen[:, k + 1 :]
            sums[k, k + 1 :] = ((p - q) ** 2 // (p + q)).sum(axis=0)
    first, second = np.triu_indices(len(names), 1)
    wanted = (sums[first, second] > 0) | (bucket == 0)
    first, second = first[wanted], second[wanted]
    return pa.table({
        "lang": pa.array([lang] * len(first), pa.string()),
        "a": pa.array([names[k] for k in first], pa.string()),
        "b": pa.array([names[k] for k in second], pa.string()),
        "value": sums[first, second],
    })


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Rows (lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``pair`` compares a source with each other source of its language over
    all terms found in at least ``min_documents`` texts of that language.  Part
    ``term`` lists the ``top_terms`` terms that the source uses more often than
    the language as a whole.  Rank 1 diverges most; ties go by item in byte
    order.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls count as empty text,
    and other columns are ignored.  Repeated rows count each time.  Sources
    without any term still take part in pairs; a source alone in its language
    has none.  An empty table gives no rows.
    """
    given = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counted = given.mapInArrow(_counted, "lang string, source string, term binary, count long, documents long")
    by_source = counted.groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents")
    )
    by_source = staged(by_source, "term-counts")
    kept = by_source.filter(F.length("term") > 0).groupBy("lang", "term").agg(
        F.sum("count").alias("lang_count"), F.sum("documents").alias("documents")
    ).filter(F.col("documents") >= min_documents).drop("documents")
    kept = staged(kept, "kept-terms")
    used = staged(by_source.drop("documents").join(kept, ["lang", "term"]), "used-terms")

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_count").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = by_source.filter(F.length("term") == 0).select("lang", "source")
    groups = groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    groups = staged(groups, "sources")
    # A language without terms has no frequencies; its sources do not differ.
    some = F.greatest("terms", F.lit(1))
    unseen = groups.select("lang", "source", frequency(F.lit(0), F.col("total"), some).alias("unseen"))
    buckets = -(-kept.count() // _TERMS_PER_BUCKET) or 1
    unseen = unseen.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    rated = used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term",
        frequency("count", "total", "terms").alias("p"),
        frequency("lang_count", "lang_total", "terms").alias("q"),
    )

    in_buckets = rated.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.lit(buckets)).cast("int").alias("bucket"))
    sums = in_buckets.groupBy("lang", "bucket").cogroup(unseen.groupBy("lang", "bucket")).applyInArrow(
        _pair_sums, "lang string, a string, b string, value long"
    )
    pairs = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                              F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = pairs.select("lang", sides.alias("side"), "value").select("lang", "side.source", "side.item", "value")

    gap = F.col("p") - F.col("q")
    value = F.call_function("div", gap * gap, F.col("p") + F.col("q"))
    telling = rated.filter("p > q").select("lang", "source", F.col("term").cast("string").alias("item"), value.alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    top = telling.withColumn("rank", rank).filter(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    all_pairs = pairs.withColumn("rank", rank).withColumn("part", F.lit("pair"))
    return all_pairs.unionByName(top).select("lang", "source", "part", "item", "value", "rank")
