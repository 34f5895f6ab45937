"""SentencePiece byte-pair encoding and decoding of whole columns, in merge rounds over numpy arrays.

A block's texts become one flat array of characters.  It is cut wherever no
piece of the vocabulary spans two neighbours, so merges on one side of a cut
never touch the other, and each distinct word between cuts is encoded once.
All words are then merged together, in rounds: each word's best pair is found
with a segmented minimum over the ranks of its neighbouring symbols, that pair
is merged wherever it stands in the word, from the left, and the array is
compacted.  Words without any pair left are done and leave the array.

The result equals that of the sentencepiece library, which is used here only to
read a model's pieces and scores.
"""

from __future__ import annotations

import codecs
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from strainline.llm.texts import Block, blocks, spread

SPACE = "▁"
#: Rank of neighbours that no piece joins.
NONE = np.iinfo(np.int32).max
_CODE_POINTS = 0x110000
_TEXTS_AT_ONCE = 256


class Pieces:
    """A model's vocabulary as lookup arrays.

    Symbols are piece ids; characters that are no piece of their own are
    numbered after the last id.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.vocab_size())
        names = [self.model.id_to_piece(k) for k in ids]
        is_byte = np.array([self.model.is_byte(k) for k in ids])
        plain = {
            names[k]: k for k in ids
            if not (is_byte[k] or self.model.is_control(k) or self.model.is_unknown(k))
        }
        self._check(model, names, is_byte, plain)
        self.byte_ids = np.flatnonzero(is_byte)

        self.run_pieces, self.run_tails = space_runs({len(name): k for name, k in plain.items() if not name.strip(SPACE)})
        joined = {name: k for name, k in plain.items() if len(name) > 1 and name.strip(SPACE)}
        scores = {name: self.model.get_score(k) for name, k in joined.items()}
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}

        characters = sorted(set("".join(joined)))
        self.size = len(names) + len(characters)
        symbols = plain | {c: len(names) + k for k, c in enumerate(characters) if c not in plain}
        self.symbol_of = np.full(_CODE_POINTS, -1, np.int32)
        for name, symbol in symbols.items():
            if len(name) == 1:
                self.symbol_of[ord(name)] = symbol

        # Characters that may stand side by side in a piece.
        self.kind_of = np.zeros(_CODE_POINTS, np.int32)
        self.kind_of[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        self.kind_of[ord(SPACE)] = self.kind_of[ord(SPACE)] or len(characters) + 1
        self.together = np.zeros((len(characters) + 2,) * 2, bool)
        texts = np.array([ord(c) for c in "\0".join([*joined, SPACE * 2])])
        self.together[self.kind_of[texts[:-1]], self.kind_of[texts[1:]]] = True
        self.together[0] = self.together[:, 0] = False

        # Every way to join two symbols into a piece, and pieces that can be part of a better one.
        pairs, self.eager = {}, np.zeros(self.size, bool)
        for name, k in joined.items():
            for cut in range(1, len(name)):
                left, right = name[:cut], name[cut:]
                if left in symbols and right in symbols:
                    pairs[symbols[left] * self.size + symbols[right]] = (ranks[scores[name]], k)
                    for part in (left, right):
                        self.eager[symbols[part]] |= part in scores and scores[part] <= scores[name]
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_rank, self.pair_piece = np.array([pairs[key] for key in self.pairs.tolist()], np.int32).T

        # What each piece looks like when decoded.
        surfaces = [
            b"" if self.model.is_control(k) else bytes([int(names[k][3:5], 16)]) if is_byte[k]
            else " ⁇ ".encode() if self.model.is_unknown(k) else names[k].replace(SPACE, " ").encode()
            for k in ids
        ]
        self.surface_at = np.cumsum([0, *map(len, surfaces)])
        self.surfaces = np.frombuffer(b"".join(surfaces), np.uint8)
        self.opens_with_space = np.array([name.startswith(SPACE) for name in names])

    def _check(self, model: bytes, names: list[str], is_byte: np.ndarray, plain: dict[str, int]) -> None:
        """Only byte-pair models that change nothing but spaces, and have a piece for every byte, are supported."""
        normal = sentencepiece.SentencePieceNormalizer(model_proto=model).normalize("  ﬁ ")
        spaces = [self.model.get_score(k) for name, k in plain.items() if len(name) > 1 and not name.strip(SPACE)]
        others = [self.model.get_score(k) for name, k in plain.items() if len(name) > 1 and name.strip(SPACE)]
        if (
            normal != SPACE * 3 + "ﬁ" + SPACE
            or is_byte.sum() != 256
            or SPACE not in plain
            or any(map(self.model.is_unused, range(len(names))))
            or len(set(spaces)) > 1
            or (spaces and spaces[0] >= min(others))
            or any(SPACE * 2 in name and name.strip(SPACE) for name in names)
        ):
            raise ValueError("the model does not keep texts as they are, or is no byte-pair model with byte fallback")

    def ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of joining each two symbols; NONE where no piece does."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = self.pairs[at] == keys
        return np.where(found, self.pair_rank[at], NONE), self.pair_piece[at]


def merged(pieces: Pieces, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge each word's symbols until no pair remains; symbols and their words, in order.

    ``words`` holds the number of the word that each symbol belongs to, ascending.
    """
    done = []
    rank, piece = np.full(len(symbols), NONE, np.int32), np.zeros(len(symbols), np.int32)
    stale = np.flatnonzero(words[:-1] == words[1:])
    while len(symbols):
        rank[stale], piece[stale] = pieces.ranks(symbols[stale], symbols[stale + 1])
        starts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        lengths = np.diff(np.append(starts, len(words)))
        best = np.minimum.reduceat(rank, starts)
        open_ = best < NONE
        if not open_.all():
            left = np.repeat(open_, lengths)
            done.append((symbols[~left], words[~left]))
            symbols, words, rank, piece = symbols[left], words[left], rank[left], piece[left]
            best, lengths = best[open_], lengths[open_]
            if not len(symbols):
                break
        chosen = np.flatnonzero(rank == np.repeat(best, lengths))
        # Of neighbouring places only every other one can merge, counted from the left.
        follows = np.append(False, np.diff(chosen) == 1)
        opening = np.maximum.accumulate(np.where(follows, 0, np.arange(len(chosen))))
        chosen = chosen[(np.arange(len(chosen)) - opening) % 2 == 0]
        # A piece that may at once become part of a better one is merged once a round.
        first = np.append(True, words[chosen[1:]] != words[chosen[:-1]])
        chosen = chosen[first | ~pieces.eager[piece[chosen]]]

        symbols[chosen] = piece[chosen]
        kept = np.ones(len(symbols), bool)
        kept[chosen + 1] = False
        place = np.cumsum(kept) - 1
        symbols, words, rank, piece = symbols[kept], words[kept], rank[kept], piece[kept]
        now = place[chosen]
        rank[now] = NONE
        changed = np.zeros(len(symbols), bool)
        changed[now] = changed[now[now > 0] - 1] = True
        stale = np.flatnonzero(changed[:-1] & (words[:-1] == words[1:]))
    symbols, words = (np.concatenate(part) for part in zip(*done)) if done else (symbols, words)
    order = np.argsort(words, kind="stable")
    return symbols[order], words[order]


def space_runs(pieces: dict[int, int]) -> tuple[tuple[int, int], np.ndarray]:
    """How runs of spaces are cut into ``pieces``, which are given by their length.

    Such pieces have equal scores, so the leftmost pair always merges first and
    a run becomes copies of one longest piece and a tail.  Returns that piece
    with its length, and for each shorter run the piece that starts at each of
    its places, -1 for none.
    """

    def cut(length: int) -> list[int]:
        parts = [1] * length
        while pairs := [k for k in range(len(parts) - 1) if parts[k] + parts[k + 1] in pieces]:
            parts[pairs[0] : pairs[0] + 2] = [parts[pairs[0]] + parts[pairs[0] + 1]]
        return parts

    longest = cut(2 * max(pieces))[0]
    tails = np.full((longest, longest), -1)
    for length in range(1, longest):
        parts = cut(length)
        tails[length, np.cumsum([0, *parts[:-1]])] = [pieces[part] for part in parts]
    return (longest, pieces[longest]), tails


def with_space_runs(pieces: Pieces, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the spaces that are left in a word; their pieces have the lowest scores, so they come last."""
    is_space = symbols == pieces.symbol_of[ord(SPACE)]
    if not (is_space[:-1] & is_space[1:]).any():
        return symbols, words
    opens = is_space & np.append(True, ~is_space[:-1] | (words[1:] != words[:-1]))
    run, at = (np.cumsum(opens) - 1)[is_space], np.flatnonzero(is_space)
    at = at - np.flatnonzero(opens)[run]
    length = np.bincount(run)[run]
    longest, piece = pieces.run_pieces
    tail = length % longest
    in_tail = pieces.run_tails[tail, np.maximum(at - length + tail, 0)]
    symbols = symbols.copy()
    symbols[is_space] = np.where(at >= length - tail, in_tail, np.where(at % longest == 0, piece, -1))
    kept = ~is_space
    kept[is_space] = symbols[is_space] >= 0
    return symbols[kept], words[kept]


def encoded_block(pieces: Pieces, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block's texts, one after the other, and how many each text has."""
    codes, lengths = characters(block)
    # Each text but an empty one starts with a space of its own.
    full = lengths > 0
    if not full.any():
        return np.zeros(0, np.int32), np.zeros(block.count, np.int64)
    text_starts = (np.cumsum(lengths) - lengths)[full]
    codes = np.insert(np.where(codes == 0x20, ord(SPACE), codes), text_starts, ord(SPACE))
    text_starts = text_starts + np.arange(len(text_starts))

    kinds = pieces.kind_of[codes]
    cut = np.append(True, ~pieces.together[kinds[:-1], kinds[1:]])
    cut[text_starts] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(codes))
    _, first, word = np.unique(Block(codes, np.array([0, len(codes)])).hashes(starts, ends), return_index=True, return_inverse=True)

    sizes = ends[first] - starts[first]
    chars = codes[spread(starts[first], sizes)]
    words = np.repeat(np.arange(len(first)), sizes)
    # A character that no piece has is a word of its own; it is numbered below 0 until its bytes are written.
    symbols = pieces.symbol_of[chars]
    symbols = np.where(symbols < 0, -1 - chars.astype(np.int32), symbols)
    symbols, words = with_space_runs(pieces, *merged(pieces, symbols, words))
    ids, words = with_bytes(pieces, symbols, words)

    counts = np.bincount(words, minlength=len(first))
    per_word = counts[word]
    ids = ids[spread((np.cumsum(counts) - counts)[word], per_word)]
    in_text = np.zeros(block.count, np.int64)
    in_text[full] = np.add.reduceat(per_word, np.searchsorted(starts, text_starts))
    return ids.astype(np.int32), in_text


def characters(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The code points of a block and the number of them in each text; invalid bytes become U+FFFD."""
    raw = block.data.tobytes()
    try:
        codes = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        before = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))[block.bounds]
        return codes, np.diff(before)
    except UnicodeDecodeError:
        texts = [raw[i:j].decode(errors=_BYTEWISE) for i, j in zip(block.bounds[:-1], block.bounds[1:])]
        return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), np.array(list(map(len, texts)))


def with_bytes(pieces: Pieces, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Write characters without a piece as the pieces of their bytes."""
    missing = (symbols < 0) | (symbols >= pieces.model.vocab_size())
    if not missing.any():
        return symbols, words
    named = np.flatnonzero(pieces.symbol_of >= pieces.model.vocab_size())
    names = dict(zip(pieces.symbol_of[named].tolist(), named.tolist()))
    found = [chr(names[s] if s >= 0 else -1 - s).encode() for s in symbols[missing].tolist()]
    lengths = np.ones(len(symbols), np.int64)
    lengths[missing] = list(map(len, found))
    out = np.repeat(symbols, lengths)
    out[np.repeat(missing, lengths)] = pieces.byte_ids[np.frombuffer(b"".join(found), np.uint8)]
    return out, np.repeat(words, lengths)


def _replace_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


_BYTEWISE = "strainline-bytewise"
codecs.register_error(_BYTEWISE, _replace_byte)


def decoded(pieces: Pieces, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
    """The text of each list of ids; list i is ``ids[bounds[i]:bounds[i + 1]]``."""
    sizes = np.diff(pieces.surface_at)[ids]
    data = pieces.surfaces[spread(pieces.surface_at[ids], sizes)].tobytes()
    at = np.append(0, np.cumsum(sizes))
    # The space that encoding puts before a text is not part of it.
    visible = np.append(np.flatnonzero(sizes), len(ids))
    first = visible[np.searchsorted(visible, bounds[:-1])]
    drop = (first < bounds[1:]) & pieces.opens_with_space[ids[np.minimum(first, len(ids) - 1)]] if len(ids) else np.zeros(len(bounds) - 1, bool)
    spans = zip((at[bounds[:-1]] + drop).tolist(), at[bounds[1:]].tolist())
    return [data[i:j].decode(errors=_BYTEWISE) for i, j in spans]


@cache
def load(model: bytes) -> Pieces:
    """The lookup arrays of a model, made once by each worker."""
    return Pieces(model)


def read_model(path: str) -> bytes:
    """A model file, checked for being supported."""
    with open(path, "rb") as file:
        model = file.read()
    load(model)
    return model


def encode(text: Column | str, model: bytes) -> Column:
    """The piece ids of a text, as an array of ints, without ids for its begin and end.

    Null and empty texts have an empty array.  Texts are encoded whole, however
    long; bytes that are no UTF-8 count as U+FFFD.
    """

    def ids_of(column: pa.Array) -> pa.Array:
        found = [encoded_block(load(model), block) for block in blocks(column)]
        ids, counts = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int32),) * 2
        bounds = np.append(0, np.cumsum(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids))

    return F.arrow_udf(ids_of, "array<int>")(text)


def decode(ids: Column | str, model: bytes) -> Column:
    """The text that piece ids stand for; null and empty arrays give an empty text.

    Ids may be cut anywhere: bytes that make no whole character become U+FFFD.
    Control ids leave no trace, not even between two bytes of a character.
    Null ids are left out, and an id that the model does not have is an error.
    """

    def text_of(column: pa.Array) -> pa.Array:
        column = column.fill_null([])
        values = column.flatten()
        bounds = np.append(0, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False)))
        known = values.is_valid().to_numpy(zero_copy_only=False)
        bounds = np.append(0, np.cumsum(known))[bounds]
        texts = []
        for start in range(0, len(column), _TEXTS_AT_ONCE):
            some = bounds[start : start + _TEXTS_AT_ONCE + 1]
            part = values.drop_null()[some[0] : some[-1]].to_numpy()
            texts += decoded(load(model), part, some - some[0])
        return pa.array(texts, pa.string())

    return F.arrow_udf(text_of, "string")(ids)
