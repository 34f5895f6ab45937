"""Benchmark passages in training text, found with a positional inverted index.

``build_index`` cuts the corpus into segments of a few megabytes and stores,
for each segment, its terms in order and the word positions where each occurs.
The index is written once; every search reads it instead of the texts.

A passage is a window of consecutive words of a benchmark item.  In a segment
a search starts from the window's rarest term, shifts that term's positions
back by the term's place in the window, and keeps the shifted positions that
the next rarer terms confirm, until all have.  With ``slack`` a term may stand
that many words off its place, which finds passages whose words were moved.

Benchmark texts are searched in blocks of bounded size, each sent to all tasks
in turn, so neither the corpus nor the benchmark has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainline.llm.rows import numbered
from strainline.llm.texts import ALNUM, blocks
from strainline.workspace import discard, staged

WINDOW_WORDS = 10
#: Most bytes of benchmark text that are sent to the tasks at once.
SEARCH_BYTES = 4 << 20


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The stored index of ``docs``: one row per segment.

    ``keys`` and ``lengths`` name the segment's texts and their numbers of
    words; ``terms`` are the hashes of its words in ascending order, ``sizes``
    how often each occurs, and ``places`` the positions term by term, counted
    over the whole segment (numbers packed as bytes).
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"keys array<{kind}>, lengths array<int>, terms binary, sizes binary, places binary"

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for block in blocks(batch.column(1)):
                block = block.lower()
                starts, ends = block.spans(ALNUM[block.data])
                lengths = np.bincount(block.text_of(starts), minlength=block.count).astype(np.int32)
                hashes = block.hashes(starts, ends)
                places = np.argsort(hashes, kind="stable").astype(np.int32)
                terms, sizes = np.unique(hashes, return_counts=True)
                keys = batch.column(0).slice(row, block.count)
                row += block.count
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([keys.to_pylist()], pa.list_(keys.type)),
                        pa.array([lengths], pa.list_(pa.int32())),
                        *(pa.array([x.tobytes()]) for x in (terms, sizes.astype(np.int32), places)),
                    ],
                    ["keys", "lengths", "terms", "sizes", "places"],
                )

    found = docs.select(key, text).mapInArrow(segments, schema)
    return staged(found.withColumn("segment", F.monotonically_increasing_id()), "index")


class Passages:
    """The windows of a block of benchmark items, ready to be looked up."""

    def __init__(self, texts: pa.Array, size: int):
        tokens, starts, lengths, items, words, first = [], [], [], [], 0, 0
        for block in blocks(texts):
            block = block.lower()
            begin, end = block.spans(ALNUM[block.data])
            counts = np.bincount(block.text_of(begin), minlength=block.count)
            tokens.append(block.hashes(begin, end))
            for item, count in enumerate(counts.tolist()):
                if count:
                    n = max(count - size + 1, 1)
                    starts.append(words + np.arange(n))
                    lengths.append(np.full(n, min(count, size)))
                    items.append(np.full(n, first + item))
                words += count
            first += block.count
        joined = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
        self.size = size
        self.terms, self.tokens = np.unique(joined(tokens, np.uint64), return_inverse=True)
        self.starts, self.lengths, self.items = (joined(x, np.int64) for x in (starts, lengths, items))

    def find(
        self, terms: np.ndarray, sizes: np.ndarray, places: np.ndarray, texts: np.ndarray, slack: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows and the word positions where they start and end, in one segment.

        ``texts`` is the number of the text that each word of the segment is in.
        """
        none = (np.zeros(0, np.int64),) * 3
        if not len(terms) or not len(self.starts):
            return none
        heads = np.cumsum(sizes) - sizes
        slot = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        count = np.where(terms[slot] == self.terms, sizes[slot], 0)
        missing = np.append(0, np.cumsum(count[self.tokens] == 0))
        possible = np.flatnonzero(missing[self.starts + self.lengths] == missing[self.starts])
        if not len(possible):
            return none
        # A window shorter than others repeats its last word, which changes nothing.
        offsets = np.minimum(np.arange(self.size), self.lengths[possible, None] - 1)
        tokens = self.tokens[self.starts[possible, None] + offsets]
        order = np.argsort(count[tokens], axis=1, kind="stable")
        offsets, tokens = np.take_along_axis(offsets, order, 1), np.take_along_axis(tokens, order, 1)

        term_at = np.empty(len(places), np.int64)
        term_at[places] = np.repeat(np.arange(len(terms)), sizes)
        rarest = tokens[:, 0]
        repeats = count[rarest]
        window = np.repeat(np.arange(len(possible)), repeats)
        nth = np.arange(len(window)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        found = places[heads[slot[rarest]][window] + nth].astype(np.int64)
        start, text = found - offsets[window, 0], texts[found]
        # If the rarest term itself moved, the window seems to start or end up to ``slack`` words outside the text.
        first, last = start + slack, start + self.lengths[possible][window] - 1 - slack
        inside = (first >= 0) & (last < len(places))
        inside &= (texts[np.clip(first, 0, len(places) - 1)] >= text) & (texts[np.clip(last, 0, len(places) - 1)] <= text)
        window, start, text = window[inside], start[inside], text[inside]
        for k in range(1, self.size):
            wanted, place = slot[tokens[window, k]], start + offsets[window, k]
            met = np.zeros(len(start), bool)
            for moved in range(-slack, slack + 1):
                at = np.clip(place + moved, 0, len(places) - 1)
                met |= (term_at[at] == wanted) & (texts[at] == text)
            window, start, text = window[met], start[met], text[met]
        length, after = self.lengths[possible[window]], np.searchsorted(texts, text, "right")
        start = np.maximum(np.minimum(start, after - length), np.searchsorted(texts, text))
        return possible[window], start, np.minimum(start + length, after)


def search(
    index: DataFrame,
    items: DataFrame,
    item: str = "item_id",
    text: str = "text",
    size: int = WINDOW_WORDS,
    slack: int = 0,
) -> DataFrame:
    """Rows (key, n_words, n_hit, items), one for each text of ``index``.

    ``n_hit`` counts the text's words inside any occurrence of a window of
    ``size`` words of an item; an item of fewer words is one window.  ``items``
    are the distinct ids of the items with such a window, in no set order.  An
    item with a null id still counts in ``n_hit`` but is not listed.  Null and
    empty texts have no words and no hits; an empty benchmark hits nothing.
    """
    spark = index.sparkSession
    items = items.select(F.col(item).alias("item"), F.col(text).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // SEARCH_BYTES) or 1
    kind = index.schema["keys"].dataType.elementType.simpleString()
    item_kind = items.schema["item"].dataType.simpleString()
    schema = f"segment long, row int, key {kind}, n_words int, hits array<int>, items array<{item_kind}>"

    def matches(part: int) -> DataFrame:
        block = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()
        passages = Passages(block.column("text"), size)
        sent = spark.sparkContext.broadcast((passages, block.column("item").combine_chunks()))

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages, names = sent.value
            for batch in batches:
                for n in range(batch.num_rows):
                    yield segment_matches(passages, names, batch.slice(n, 1), slack)

        return index.mapInArrow(look_up, schema)

    found = reduce(DataFrame.unionByName, map(matches, range(parts)))
    merged = found.groupBy("segment", "row").agg(
        F.first("key").alias("key"),
        F.first("n_words").cast("long").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )
    return merged.select("key", "n_words", "n_hit", "items")


def segment_matches(
    passages: Passages, names: pa.Array, segment: pa.RecordBatch, slack: int
) -> pa.RecordBatch:
    """One row for each text of a segment: the words that windows hit and the items they are from."""
    keys = segment.column("keys").flatten()
    lengths = segment.column("lengths").flatten().to_numpy()
    terms, sizes, places = (
        np.frombuffer(segment.column(name)[0].as_py(), dtype)
        for name, dtype in (("terms", np.uint64), ("sizes", np.int32), ("places", np.int32))
    )
    n, texts = len(keys), np.repeat(np.arange(len(lengths)), lengths)
    windows, starts, ends = passages.find(terms, sizes, places, texts, slack)
    edges = np.zeros(len(places) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    hit = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
    first_word = np.cumsum(lengths) - lengths
    pairs = np.unique(np.stack([texts[starts], passages.items[windows]]), axis=1)
    named = names.take(pa.array(pairs[1]))
    known = np.asarray(named.is_valid())
    pairs, named = pairs[:, known], named.drop_null()
    cuts = lambda owners: pa.array(np.searchsorted(owners, np.arange(n + 1)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            pa.repeat(segment.column("segment")[0], n),
            pa.array(np.arange(n, dtype=np.int32)),
            keys,
            pa.array(lengths, pa.int32()),
            pa.ListArray.from_arrays(cuts(texts[hit]), pa.array(hit - first_word[texts[hit]], pa.int32())),
            pa.ListArray.from_arrays(cuts(pairs[0]), named),
        ],
        ["segment", "row", "key", "n_words", "hits", "items"],
    )


def without_benchmark(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no window of a benchmark item."""
    rows, number = numbered(docs)
    index = build_index(rows, number, text)
    found = search(index, items).filter("n_hit > 0")
    hit = staged(found.select(F.col("key").alias(number)), "contaminated")
    discard(index)
    return rows.join(hit, number, "left_anti").drop(number)
