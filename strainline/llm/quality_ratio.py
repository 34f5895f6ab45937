"""Quality rules: a text stays if it reads more like trusted text than like the raw corpus.

Texts are bags of hashed character n-grams.  Two multinomials over the same
fixed number of buckets are estimated, one from every text of the corpus and
one from trusted texts, and a text's score is the mean of
``log(p_trusted / p_corpus)`` over its n-grams.  Being a mean, it does not
depend on length, so one threshold judges every text alike and the same text
always gets the same verdict.

The corpus counts cover all texts.  Trusted texts are picked by id from a
labelled sample of at most ``MAX_TRUSTED`` ids, the only thing besides the
bucket table that is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strainline.llm.measures import COUNTS, all_counts, column_of
from strainline.llm.rows import free_name
from strainline.llm.texts import Block, blocks

GRAM_BYTES = 4
BUCKETS = 1 << 14
MAX_TRUSTED = 20_000
SMOOTHING = 1.0
#: Mean log ratio under which a text is rejected.
MIN_RATIO = -0.25
MIN_WORDS = 50
MAX_REPEAT_PCT = 50


def gram_buckets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the n-gram that starts at each byte, and whether it ends within its text."""
    size = len(block.data)
    padded = np.append(block.data, np.zeros(GRAM_BYTES, np.uint8)).astype(np.uint32)
    codes = np.zeros(size, np.uint32)
    for k in range(GRAM_BYTES):
        codes |= padded[k : k + size] << np.uint32(8 * k)
    whole = np.ones(size, bool)
    for k in range(1, GRAM_BYTES):
        crossing = block.bounds[1:] - k
        whole[crossing[crossing >= 0]] = False
    codes *= np.uint32(0x9E3779B1)
    return codes >> np.uint32(32 - (BUCKETS - 1).bit_length()), whole


def corpus_counts(docs: DataFrame, trusted: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (bucket, corpus, trusted): how often each bucket occurs in all and in trusted texts.

    Each task sends one row per bucket, whatever the number of its texts.
    """
    marked = docs.select(F.col(text).alias("text"), F.col(key).alias("key")).join(
        F.broadcast(trusted.select(F.col(trusted.columns[0]).alias("key"), F.lit(True).alias("good"))), "key", "left"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            good = np.asarray(batch.column("good").fill_null(False).to_numpy(zero_copy_only=False), bool)
            row = 0
            for block in blocks(batch.column("text")):
                buckets, whole = gram_buckets(block)
                marks = np.repeat(good[row : row + block.count], np.diff(block.bounds))
                total[0] += np.bincount(buckets[whole], minlength=BUCKETS)
                total[1] += np.bincount(buckets[whole & marks], minlength=BUCKETS)
                row += block.count
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(total[0]), pa.array(total[1])],
            ["bucket", "corpus", "trusted"],
        )

    return (
        marked.select("text", "good")
        .mapInArrow(count, "bucket int, corpus long, trusted long")
        .groupBy("bucket")
        .agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted"))
    )


def log_ratios(counts: DataFrame) -> np.ndarray:
    """``log(p_trusted / p_corpus)`` by bucket; all zero when there is no trusted text."""
    table = np.zeros((2, BUCKETS))
    for row in counts.collect():
        table[:, row["bucket"]] = row["corpus"], row["trusted"]
    if not table[1].any():
        return np.zeros(BUCKETS)
    smooth = table + SMOOTHING
    shares = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    return shares[1] - shares[0]


def judge(text: Column, ratios: np.ndarray) -> Column:
    """A struct of the text's counts (see ``measures``) and its mean log ratio, 0 without n-grams."""

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double")
    def scored(column: pa.Array) -> pa.Array:
        found = all_counts(column)
        scores = []
        for block in blocks(column):
            buckets, whole = gram_buckets(block)
            sums = np.append(0.0, np.cumsum(np.where(whole, ratios[buckets], 0.0)))
            grams = np.append(0, np.cumsum(whole))
            per_text = lambda running: np.diff(running[block.bounds])
            scores.append(per_text(sums) / np.maximum(per_text(grams), 1))
        return pa.StructArray.from_arrays(
            [*(column_of(found[name], pa.int64()) for name in COUNTS), column_of(scores, pa.float64())],
            [*COUNTS, "ratio"],
        )

    return scored(text)


def quality_verdicts(
    docs: DataFrame,
    trusted: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_ratio: float = MIN_RATIO,
    name: str = "quality",
) -> DataFrame:
    """``docs`` with a struct column ``name``: counts, ``ratio``, ``base_failed`` and ``kept``.

    ``trusted`` has one column of distinct ids, at most ``MAX_TRUSTED`` of them
    (see ``trusted_ids``).  ``base_failed`` marks texts of under 50 words and
    texts more than half of whose words lie in repeated three-word passages;
    they are rejected whatever their ratio.  A null or empty text has no words
    and is rejected; rows are judged one by one, so repeated rows and ids get
    equal verdicts.  An empty corpus gives no rows.  A column of ``docs``
    already called ``name`` is replaced.
    """
    ratios = log_ratios(corpus_counts(docs, trusted, key, text))
    q = F.col(name)
    failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEAT_PCT * q["n_words"])
    return docs.withColumn(name, judge(F.col(text), ratios)).withColumn(
        name,
        q.withField("base_failed", failed).withField("kept", ~failed & (q["ratio"] >= min_ratio)),
    )


def good_texts(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps."""
    quality = free_name(docs, "_quality")
    return quality_verdicts(docs, trusted, key, text, name=quality).filter(f"{quality}.kept").drop(quality)


def trusted_ids(labels: DataFrame, key: str = "doc_id", label: str = "quality") -> DataFrame:
    """Up to ``MAX_TRUSTED`` distinct ids labelled 1, chosen by the hash of the id."""
    return (
        labels.filter((F.col(label) == 1) & F.col(key).isNotNull())
        .select(key)
        .distinct()
        .orderBy(F.xxhash64(key), key)
        .limit(MAX_TRUSTED)
    )
