"""Quality classifier: a generalised additive model with pairwise interactions.

A text is described by a few measures of its shape.  Each measure is cut into
bins, and the model is one lookup table per measure and one per chosen pair of
measures; a text's log-odds are the sum of the entries of its bins.  Tables are
learned by boosting: shallow trees over the bins of one measure are fitted to
what the model still gets wrong, one measure after the other in cycles, then
over the pairs with the strongest remaining interaction.

Training takes at most ``MAX_LABELLED`` labelled texts.  Only their measures
reach the driver, a few numbers each.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.llm.measures import block_counts
from strainline.llm.texts import WHITE, Block, blocks

MAX_LABELLED = 20_000
BINS = 32
CYCLES, PAIR_CYCLES = 60, 20
PAIRS = 5
LEARNING_RATE = 0.2
LEAF_PENALTY = 1.0

BYTE_CLASSES = {
    "upper": range(0x41, 0x5B),
    "digit": range(0x30, 0x3A),
    "exclamation": b"!?",
    "punctuation": b".,;:'\"()-",
    "symbol": b"#*$%&|<>@=_/\\{}[]~^+",
    "beyond_ascii": range(0x80, 0x100),
}
MEASURES = (
    "log_words", "word_length", "repeated_words", "repeated_lines", "distinct_words", "capitalised_words",
    *BYTE_CLASSES,
)


def measures(block: Block) -> np.ndarray:
    """A row of MEASURES for each text of a block; all zero for a text without words."""
    counts = block_counts(block)
    words = np.maximum(counts["n_words"], 1)
    starts, ends = block.spans(~WHITE[block.data])
    texts = block.text_of(starts)
    distinct = np.unique(np.stack([texts.astype(np.uint64), block.hashes(starts, ends)]), axis=1)[0]
    capitals = (block.data[starts] >= 0x41) & (block.data[starts] <= 0x5A)
    size = np.maximum(np.diff(block.bounds), 1)
    columns = [
        np.log1p(counts["n_words"]),
        counts["word_chars"] / words,
        counts["n_repeat_words"] / words,
        counts["n_dup_lines"] / words,
        np.bincount(distinct.astype(np.int64), minlength=block.count) / words,
        np.bincount(texts[capitals], minlength=block.count) / words,
    ]
    for members in BYTE_CLASSES.values():
        chosen = np.zeros(256, bool)
        chosen[list(members)] = True
        running = np.append(0, np.cumsum(chosen[block.data]))
        columns.append(np.diff(running[block.bounds]) / size)
    return np.stack(columns, axis=1)


def all_measures(column: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros((0, len(MEASURES))), *map(measures, blocks(column))])


class AdditiveModel:
    """Lookup tables over binned measures; ``scores`` adds up the entries of each row's bins."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        grid = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(column, grid)) if len(rows) else grid for column in rows.T]
        self.tables = np.zeros((rows.shape[1], BINS))
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.base = float(np.log(share / (1 - share)))
        if len(np.unique(labels)) == 2:
            self._learn(self.bins(rows), labels)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        columns = [np.searchsorted(edges, column, "right") for edges, column in zip(self.edges, rows.T)]
        return np.stack(columns, axis=1)

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        for (a, b), table in self.pairs.items():
            total += table[bins[:, a], bins[:, b]]
        return total

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(self.bins(rows))))

    def _learn(self, bins: np.ndarray, labels: np.ndarray) -> None:
        total = np.full(len(bins), self.base)
        for _ in range(CYCLES):
            for k, table in enumerate(self.tables):
                miss, weight = residuals(total, labels)
                step = tree(*(np.bincount(bins[:, k], x, BINS) for x in (miss, weight)), depth=2)
                table += step
                total += step[bins[:, k]]
        miss, weight = residuals(total, labels)
        strength = {
            pair: np.abs(pair_tree(*pair_sums(bins, pair, miss, weight))).sum()
            for pair in combinations(range(bins.shape[1]), 2)
        }
        for pair in sorted(strength, key=strength.get, reverse=True)[:PAIRS]:
            self.pairs[pair] = np.zeros((BINS, BINS))
        for _ in range(PAIR_CYCLES):
            for pair, table in self.pairs.items():
                step = pair_tree(*pair_sums(bins, pair, *residuals(total, labels)))
                table += step
                total += step[bins[:, pair[0]], bins[:, pair[1]]]


def residuals(log_odds: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = 1 / (1 + np.exp(-log_odds))
    return labels - p, p * (1 - p)


def pair_sums(
    bins: np.ndarray, pair: tuple[int, int], miss: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    cell = bins[:, pair[0]] * BINS + bins[:, pair[1]]
    return tuple(np.bincount(cell, x, BINS * BINS).reshape(BINS, BINS) for x in (miss, weight))


def best_split(miss: np.ndarray, weight: np.ndarray) -> int:
    """How many leading bins form the left side of the split that explains most."""
    left, right = np.cumsum(miss)[:-1], np.cumsum(miss[::-1])[::-1][1:]
    left_weight, right_weight = np.cumsum(weight)[:-1], np.cumsum(weight[::-1])[::-1][1:]
    return 1 + int(np.argmax(left**2 / (left_weight + LEAF_PENALTY) + right**2 / (right_weight + LEAF_PENALTY)))


def tree(miss: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """The value of each bin in a tree of up to ``2 ** depth`` leaves, scaled by the learning rate."""
    if not depth or len(miss) < 2:
        return np.full(len(miss), LEARNING_RATE * miss.sum() / (weight.sum() + LEAF_PENALTY))
    cut = best_split(miss, weight)
    return np.concatenate([tree(miss[:cut], weight[:cut], depth - 1), tree(miss[cut:], weight[cut:], depth - 1)])


def pair_tree(miss: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One split of the first measure, then one of the second on either side."""
    cut = best_split(miss.sum(axis=1), weight.sum(axis=1))
    values = np.empty_like(miss)
    for side in (slice(None, cut), slice(cut, None)):
        values[side] = tree(miss[side].sum(axis=0), weight[side].sum(axis=0), depth=1)
    return values


def fit(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text") -> AdditiveModel:
    """A model of ``label`` (0 or 1) learned from the texts whose keys are in ``labels``.

    Uses at most MAX_LABELLED labelled keys, chosen by their hash.  Null keys
    and labels are left out; without labelled texts every score is one half.
    """
    chosen = labelled_sample(labels, label, key)
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    described = F.arrow_udf(lambda column: pa.array(list(all_measures(column)), pa.list_(pa.float64())), "array<double>")
    rows = sample.select(described("text").alias("row"), "label").toPandas()
    matrix = np.array(rows["row"].tolist(), float).reshape(-1, len(MEASURES))
    return AdditiveModel(matrix, rows["label"].to_numpy(float))


def labelled_sample(labels: DataFrame, label: str, key: str) -> DataFrame:
    """Rows (key, label) of at most MAX_LABELLED distinct keys; a key labelled both ways counts as 1."""
    return (
        labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .dropna()
        .groupBy("key")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(MAX_LABELLED)
    )


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """The probability, from 0 to 1, that the label of each text is 1; a null text counts as empty."""
    return F.arrow_udf(lambda column: pa.array(model.scores(all_measures(column)), pa.float64()), "double")(text)
