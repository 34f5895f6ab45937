"""Counts that describe a text's shape: words, symbols, repeated lines and passages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from strainline.llm.texts import WHITE, Block, blocks, mixed, repeated, windows

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
WINDOW_WORDS = 3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def block_counts(block: Block) -> dict[str, np.ndarray]:
    """The COUNTS of each text of a block.

    ``n_dup_lines`` counts lines with a word that equal an earlier line of the
    text; ``n_repeat_words`` counts the words inside any window of three words
    that occurs at least twice in the text, its first place included.
    """
    data, n = block.data, block.count
    starts, ends = block.spans(~WHITE[data])
    texts = block.text_of(starts)
    per_text = lambda positions: np.bincount(block.text_of(positions), minlength=n)

    line_starts, line_ends = block.lines()
    words_before = np.searchsorted(starts, np.concatenate([line_starts, line_ends]))
    worded = words_before[len(line_starts) :] > words_before[: len(line_starts)]
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_texts = block.text_of(line_starts)
    salt = mixed(np.arange(1, n + 1, dtype=np.uint64))
    _, firsts = np.unique(block.hashes(line_starts, line_ends) ^ salt[line_texts], return_index=True)

    at, keys = windows(block.hashes(starts, ends), texts, WINDOW_WORDS)
    again = at[repeated(keys ^ salt[texts[at]])]
    covered = np.zeros(len(starts), bool)
    for k in range(WINDOW_WORDS):
        covered[again + k] = True

    letters = ~WHITE[data] & ((data & 0xC0) != 0x80)
    return {
        "n_words": np.bincount(texts, minlength=n),
        "word_chars": per_text(np.flatnonzero(letters)),
        "n_symbols": per_text(np.flatnonzero(SYMBOLS[data])),
        "n_dup_lines": np.bincount(line_texts, minlength=n) - np.bincount(line_texts[firsts], minlength=n),
        "n_repeat_words": np.bincount(texts[covered], minlength=n),
    }


def column_of(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    return pa.array(np.concatenate(parts) if parts else np.zeros(0), kind)


def all_counts(column: pa.Array) -> dict[str, list[np.ndarray]]:
    found: dict[str, list[np.ndarray]] = {name: [] for name in COUNTS}
    for block in blocks(column):
        for name, values in block_counts(block).items():
            found[name].append(values)
    return found
