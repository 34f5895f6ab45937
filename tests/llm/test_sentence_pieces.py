"""Encoding and decoding in merge rounds against the sentencepiece library, on texts made up here."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from strainline.llm import sentence_pieces as sp


@pytest.fixture(scope="module")
def model():
    return sp.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def texts(library):
    rng = random.Random(5)
    parts = [library.id_to_piece(k).replace("▁", " ") for k in range(259, library.vocab_size())]
    letters = list("abcdefghinorst éß\n_-=/07日")
    mixed = ["".join(rng.choice(parts if rng.random() < 0.6 else letters) for _ in range(rng.randint(1, 14))) for _ in range(3000)]
    return [
        None, "", " ", "  ", "a", "a" * 999, "ab" * 500, *(" " * n + "x" + " " * (40 - n) for n in range(40)), "▁x  ▁", "\x00\x7f\n\n\tb",
        "1234 5", "é ﬁ Ⅷ", "日本語のテキスト", "😀😀 👨‍👩‍👧", "�", "<s> </s> <unk> <0x41>", "same row", "same row",
        "".join(rng.choices("theraonis", k=3000)), " ".join(rng.choices(parts, k=200_000)), *mixed,
    ]


def test_encodes_and_decodes_as_the_library(spark, model, library, texts):
    rows = [(n, text, "clash") for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    encoded = docs.select("doc_id", sp.encode("text", model).alias("ids"))
    got = {r.doc_id: (r.ids, r.text) for r in encoded.select("*", sp.decode("ids", model).alias("text")).collect()}
    for n, ids in enumerate(library.encode([text or "" for text in texts])):
        assert got[n] == (ids, library.decode(ids)), texts[n]
    assert encoded.limit(0).count() == 0


def test_decodes_ids_that_were_cut_anywhere(spark, model, library):
    rng = random.Random(6)
    # Ordinary pieces, spaces and single bytes, which need not form characters.
    lists = [[rng.choice([0, rng.randint(3, 280), rng.randint(3, 31_999)]) for _ in range(rng.randint(0, 9))] for _ in range(2000)]
    rows = spark.createDataFrame([(n, ids) for n, ids in enumerate(lists)] + [(-1, None), (-2, [None, 264, None])], "n long, ids array<int>")
    got = {r.n: r.text for r in rows.select("n", sp.decode("ids", model).alias("text")).collect()}
    assert all(got[n] == library.decode(ids) for n, ids in enumerate(lists))
    assert (got[-1], got[-2]) == ("", "a")


def test_bytes_that_are_no_text_become_replacement_characters(model, library):
    data = np.frombuffer("so".encode() + b"\xff\xe2\x82" + "gut".encode(), np.uint8)
    ids, counts = sp.encoded_block(sp.load(model), sp.Block(data, np.array([0, 5, len(data)])))
    assert (ids.tolist(), counts.tolist()) == (sum(library.encode(["so���", "gut"]), []), list(map(len, library.encode(["so���", "gut"]))))
