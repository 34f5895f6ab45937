"""Hard negatives: rows of another label that score nearly as high as an anchor's own kind.

Vectors become whole numbers first, so scores are exact.  A shared random
rotation spreads each vector evenly over its components, and one-bit codes
describe it: the signs of the rotated vector, then the signs of what these
leave over, and so on.  Stored with them are their alignment with the vector,
which scales them best, and the length of what they do not describe.

The popcounts of two vectors' codes, times both alignments, estimate the score
of the pair.  By the Cauchy-Schwarz inequality the true score lies no
further from the estimate than the lengths left over allow, so each pair has an
interval that surely holds it.  Only pairs whose interval can still reach the
result are scored on the whole numbers.

Rows are packed into blocks of a few thousand vectors, and every block of rows
meets every block of anchors.  A meeting returns at most the wanted number of
rows for each anchor, so what is shuffled stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strainline.llm.texts import spread
from strainline.workspace import staged

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative's score must lie between these hundredths of the positive's score.
WINDOW = (50, 95)

_BLOCK_ROWS, _ANCHORS_AT_ONCE = 4096, 16
_ROW_LEVELS, _ANCHOR_LEVELS = 5, 5
#: Allowance for rounding, as a part of both vectors' lengths.
_ROUNDING = 1e-4
_NOTHING = np.iinfo(np.int64).min
_BLOCK_COLUMNS = ["numbers", "ids", "labels", "vectors", "scores"]
_BLOCK = ", ".join(f"{name} binary" for name in _BLOCK_COLUMNS)
_FOUND = "anchor long, of int, score long, id long"


@cache
def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0].astype(np.float32)


class Codes:
    """One-bit codes of whole-number vectors, with their alignments and what they leave over.

    Code k of a vector holds the signs of what is left of its rotated
    components after the codes before it, each half as heavy as the last.
    """

    def __init__(self, vectors: np.ndarray, levels: int):
        self.bits, self.levels = -(-vectors.shape[1] // 64) * 64, levels
        padded = np.zeros((len(vectors), self.bits), np.float32)
        padded[:, : vectors.shape[1]] = vectors
        turned = padded @ rotation(self.bits)
        rest, weight = turned.copy(), np.abs(turned).max(axis=1, keepdims=True) / 2
        described = np.zeros_like(turned)
        self.codes = []
        for level in range(levels):
            signs = rest >= 0
            self.codes.append(np.packbits(signs, axis=1).view(np.uint64).T.copy())
            signs = signs * np.float32(2) - 1
            described += signs * 2 ** (levels - 1 - level)
            rest -= signs * weight / 2**level
        self.alignments = (turned * described).sum(axis=1) / (described**2).sum(axis=1)
        self.lengths = np.linalg.norm(turned, axis=1)
        self.left = np.linalg.norm(turned - self.alignments[:, None] * described, axis=1)

    def intervals(self, rows: Codes, some: slice) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of ``some`` of these vectors with each of ``rows``."""
        shape = len(self.left[some]), len(rows.left)
        differ, count = np.empty(shape, np.uint64), np.empty(shape, np.uint8)
        weighed, total = np.empty(shape, np.int32), np.zeros(shape, np.int32)
        for k, mine in enumerate(self.codes):
            for n, theirs in enumerate(rows.codes):
                weight = np.int32(2 ** (self.levels - 1 - k + rows.levels - 1 - n))
                for part in range(self.bits // 64):
                    np.bitwise_xor(mine[part, some, None], theirs[part], out=differ)
                    np.bitwise_count(differ, out=count)
                    np.multiply(count, weight, out=weighed)
                    np.add(total, weighed, out=total)
        same = self.bits * (2**self.levels - 1) * (2**rows.levels - 1)
        estimate = (same - 2 * total.astype(np.float32)) * self.alignments[some, None] * rows.alignments
        # With vectors v, w and their described parts v', w': vw - v'w' = v(w - w') + (v - v')w'.
        left, length = self.left[some, None], self.lengths[some, None]
        width = length * (rows.left + _ROUNDING * rows.lengths) + left * rows.lengths + 1
        return estimate - width, estimate + width


def kth_greatest(values: np.ndarray, k: int) -> np.ndarray:
    """The k-th greatest value of each line, as a column; minus infinity for shorter lines."""
    if values.shape[1] < k:
        return np.full((len(values), 1), -np.inf, np.float32)
    return np.partition(values, -k, axis=1)[:, -k, None]


def whole_numbers(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows with a usable id, label and vector; the vector as ``size`` whole numbers."""
    limit = int((2**63 / size) ** 0.5)
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            part = batch.slice(start, _BLOCK_ROWS)
            usable = np.ones(part.num_rows, bool)
            for name in ("id", "label", "vector"):
                usable &= part.column(name).is_valid().to_numpy(zero_copy_only=False)
            vectors = part.column("vector")
            lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            values = np.floor(vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False) * SCALE)
            row, at = np.repeat(np.arange(len(lengths)), lengths), spread(np.zeros_like(lengths), lengths)
            usable[row[~(np.abs(values) <= limit)]] = False
            table, fits = np.zeros((len(lengths), size), np.int32), usable[row]
            table[row[fits], at[fits]] = values[fits]
            kept = part.select(["number", "id", "label", "anchor"]).filter(pa.array(usable))
            data = pa.array([line.tobytes() for line in table[usable]], pa.binary())
            yield pa.RecordBatch.from_arrays([*kept.columns, data], [*kept.schema.names, "vector"])


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows as blocks: the bytes of each column's values, one after the other."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_ROWS):
            part = batch.slice(start, _BLOCK_ROWS)
            columns = [part.column(name).to_numpy().tobytes() for name in ("number", "id", "label")]
            columns.append(b"".join(part.column("vector").to_pylist()))
            columns.append(part.column("scores").flatten().to_numpy().tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([column]) for column in columns], _BLOCK_COLUMNS)


def unpacked(batch: pa.RecordBatch, prefix: str = "") -> Iterator[tuple[np.ndarray, ...]]:
    """The numbers, ids, labels, vectors and positives' scores of each block."""
    for k in range(batch.num_rows):
        numbers, ids, labels, vectors, scores = (
            np.frombuffer(batch.column(prefix + name)[k].as_py(), np.int32 if name == "vectors" else np.int64)
            for name in _BLOCK_COLUMNS
        )
        yield numbers, ids, labels, vectors.reshape(len(ids), -1), scores.reshape(len(ids), -1)


def best(anchor: np.ndarray, of: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` rows of each (anchor, of): higher scores first, then smaller ids."""
    order = np.lexsort((ids, -score, of, anchor))
    opens = np.append(True, (np.diff(anchor[order]) != 0) | (np.diff(of[order]) != 0))[: len(order)]
    since = np.arange(len(order)) - np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))
    return order[since < k]


def searched(batches: Iterator[pa.RecordBatch], count: int, negatives: bool) -> Iterator[pa.RecordBatch]:
    """The first ``count`` rows of a block for each anchor of another block.

    These are rows of the anchor's label or, as ``negatives``, rows of other
    labels in the window of each positive's score.
    """
    block, coded = None, None
    for batch in batches:
        for rows, anchors in zip(unpacked(batch), unpacked(batch, "a_")):
            numbers, ids, labels, vectors, _ = rows
            if block != (numbers[0], len(numbers)):
                block, coded = (numbers[0], len(numbers)), Codes(vectors, _ROW_LEVELS)
            own, _, kinds, targets, scores = anchors
            codes, found = Codes(targets, _ANCHOR_LEVELS), []
            for start in range(0, len(own), _ANCHORS_AT_ONCE):
                some = slice(start, start + _ANCHORS_AT_ONCE)
                low, high = codes.intervals(coded, some)
                same = kinds[some, None] == labels
                if negatives:
                    wanted = [(~same, *score_window(scores[some, k, None])) for k in range(scores.shape[1])]
                else:
                    everything = np.full((len(same), 1), _NOTHING), np.full((len(same), 1), ~_NOTHING)
                    wanted = [(same & (own[some, None] != numbers), *everything)]
                for of, (allowed, least, most) in enumerate(wanted, 1):
                    sure = allowed & (low >= least) & (high <= most)
                    enough = kth_greatest(np.where(sure, low, -np.inf), count)
                    line, row = np.nonzero(allowed & (high >= np.maximum(enough, least)) & (low <= most))
                    score = np.einsum("ij,ij->i", targets[some][line], vectors[row], dtype=np.int64)
                    inside = (least[line, 0] <= score) & (score <= most[line, 0])
                    line, row, score = line[inside], row[inside], score[inside]
                    found.append((own[some][line], np.full(len(line), of, np.int32), score, ids[row]))
            anchor, of, score, partner = (np.concatenate(part) for part in zip(*found))
            top = best(anchor, of, score, partner, count)
            data = [anchor[top], of[top], score[top], partner[top]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, data)), ["anchor", "of", "score", "id"])


def score_window(positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of a negative, in whole numbers; an empty window without a positive."""
    none = positive == _NOTHING
    whole, part = np.divmod(np.where(none, 0, positive), 100)
    least = whole * WINDOW[0] - (-part * WINDOW[0] // 100)
    most = whole * WINDOW[1] + part * WINDOW[1] // 100
    return np.where(none, 1, least), np.where(none, 0, most)


def first_rows(blocks: DataFrame, anchors: DataFrame, count: int, negatives: bool = False) -> DataFrame:
    """Rows (anchor, of, score, id, rank): the first ``count`` of all blocks for each anchor."""
    other = anchors.mapInArrow(packed, _BLOCK)
    other = other.select(*(F.col(c).alias(f"a_{c}") for c in other.columns))
    found = blocks.crossJoin(other).mapInArrow(lambda batches: searched(batches, count, negatives), _FOUND)
    rank = F.row_number().over(Window.partitionBy("anchor", "of").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame,
    anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows where ``anchor`` holds.  A score is the inner product
    of two vectors whose components x became floor(256 * x); higher scores come
    first, then smaller keys.  An anchor's positives are the first other rows
    of its label.  For each of them the result has the first rows of other
    labels that score at least 50 and at most 95 hundredths as much as it.

    Keys and labels are whole numbers.  Rows take no part if their key, label or
    vector is null, if a component is null or not finite, or if scores could
    exceed 64 bits.  A shorter vector counts as if filled up with zeros.  Equal
    rows are rows of their own, also as anchors.  Fewer partners give fewer
    rows, and an empty table none.  Other columns are ignored.
    """
    given = rows.select(
        F.monotonically_increasing_id().alias("number"),
        F.col(key).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    size = max(given.agg(F.max(F.size("vector"))).first()[0] or 1, 1)
    usable = "number long, id long, label long, anchor boolean, vector binary"
    table = staged(given.mapInArrow(lambda batches: whole_numbers(batches, size), usable), "vectors")
    parallel = 4 * rows.sparkSession.sparkContext.defaultParallelism
    no_scores = F.array().cast("array<long>").alias("scores")
    blocks = table.repartition(min(-(-table.count() // _BLOCK_ROWS) or 1, parallel)).select("*", no_scores).mapInArrow(packed, _BLOCK)

    anchors = staged(table.filter("anchor"), "anchors")
    found = staged(first_rows(blocks, anchors.select("*", no_scores), positives), "positives")
    slots = [F.coalesce(F.max(F.when(F.col("rank") == k, F.col("score"))), F.lit(_NOTHING)) for k in range(1, positives + 1)]
    scores = found.groupBy(F.col("anchor").alias("number")).agg(F.array(*slots).alias("scores"))
    hard = first_rows(blocks, anchors.join(scores, "number"), negatives, negatives=True)
    of = found.select("anchor", F.col("rank").alias("of"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    names = anchors.select(F.col("number").alias("anchor"), F.col("id").alias("anchor_id"))
    return hard.join(of, ["anchor", "of"]).join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
