"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A text's 64-bit fingerprint holds, for each bit, whether most hashes of its
word shingles set it.  Near copies differ in few bits.

To find fingerprints that differ in at most two bits without comparing pairs,
each one is cut into segments, and for each segment the small Hamming ball
around its value is enumerated while the other segments stay.  All results go
into one lookup table.  Two fingerprints that differ in two bits meet there at
the value half-way between them, whether the two bits share a segment or not.
Because fingerprints are made distinct first, an entry of the table can hold at
most 65 of them; neighbours in an entry are linked after their complete
distance is checked, and links are joined into groups.  The work therefore
grows with the number of fingerprints and not with the size of groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainline.llm.rows import numbered
from strainline.llm.texts import blocks
from strainline.operators.components import connected_components
from strainline.workspace import staged

SHINGLE_WORDS = 3
HASH_SEED = 42
BITS = 64
SEGMENT_BITS = 16
MAX_DISTANCE = 2
_HASHES_AT_ONCE = 1 << 16


def text_fingerprint(words: list[bytes], size: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a word list, as an unsigned number; 0 without words.

    Shingles are ``size`` words joined by spaces, each counted as often as it
    occurs; a shorter list is one shingle.
    """
    if not words:
        return 0
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    ends = ends[size - 1 :] if len(words) >= size else ends[-1:]
    count, ones = len(ends), np.zeros(BITS, np.int64)
    for k in range(0, count, _HASHES_AT_ONCE):
        spans = zip(starts[k : k + _HASHES_AT_ONCE].tolist(), ends[k : k + _HASHES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(text[i:j], HASH_SEED) for i, j in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(column: pa.Array) -> pa.Array:
    """The fingerprint of each text (A-Z lower-cased, words cut at white space), as a signed long."""
    found = [
        text_fingerprint(block.data[block.bounds[i] : block.bounds[i + 1]].tobytes().lower().split())
        for block in blocks(column)
        for i in range(block.count)
    ]
    return pa.array(np.array(found, np.uint64).view(np.int64), pa.int64())


def segment_balls(value: Column) -> Column:
    """The value itself, and for each segment the values that differ in one of its bits."""
    flips = [
        1 << (segment + bit) for segment in range(0, BITS, SEGMENT_BITS) for bit in range(SEGMENT_BITS)
    ]
    signed = [flip - (1 << BITS) if flip >> (BITS - 1) else flip for flip in flips]
    return F.transform(
        F.array(F.lit(0).cast("long"), *(F.lit(flip).cast("long") for flip in signed)),
        lambda flip: value.bitwiseXOR(flip),
    )


def fingerprint_links(values: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most MAX_DISTANCE bits apart.

    Values that meet in the same table entry are chained in order, so groups
    come out whole although not every pair is listed.
    """
    table = values.select("fingerprint", F.explode(segment_balls(F.col("fingerprint"))).alias("entry"))
    before = F.lag("fingerprint").over(Window.partitionBy("entry").orderBy("fingerprint"))
    return (
        table.select(F.col("fingerprint").alias("a"), before.alias("b"))
        .filter(F.col("b").isNotNull() & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, fingerprint, component_id), one per row of ``docs``.

    ``component_id`` is the smallest key that can be reached over fingerprints
    at most two bits apart, the row's own included.  Null and empty texts have
    fingerprint zero and are linked like any other.  Keys may repeat or be
    null; a group without any key has a null component.  Other columns of
    ``docs`` are ignored.
    """
    rows = staged(docs.select(F.col(key).alias("key"), F.arrow_udf(fingerprints, "long")(text).alias("fingerprint")), "fingerprints")
    firsts = staged(rows.groupBy("fingerprint").agg(F.min("key").alias("first")), "fingerprints")
    groups = staged(connected_components(fingerprint_links(firsts)), "groups")
    grouped = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = staged(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "groups")
    named = staged(grouped.join(smallest, "component").select("fingerprint", "component_id"), "groups")
    return rows.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def first_of_groups(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicate texts, the first in storage order.

    Rows are told apart by a number of their own, so repeated or null ids
    neither lose a group nor keep two rows of it.
    """
    rows, number = numbered(docs)
    groups = near_duplicate_groups(rows, number, text)
    kept = groups.filter(F.col(number) == F.col("component_id")).select(number)
    return rows.join(kept, number, "left_semi").drop(number)
