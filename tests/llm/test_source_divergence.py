"""Source divergence against a plain count of every term."""

import re
from collections import Counter, defaultdict

from strainline.llm import source_divergence as sd

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string, count string"


def plain_divergence(rows, min_documents, top_terms):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        sources = {s: c for (l, s), c in counts.items() if l == lang}
        whole = sum(sources.values(), Counter())

        totals = {id(c): sum(c[t] for t in kept) for c in (whole, *sources.values())}

        def p(count, term):
            return 1 + 10**9 * (count[term] + 2) // (totals[id(count)] + 2 * len(kept))

        def f(a, b):
            return (a - b) ** 2 // (a + b)

        for source, count in sources.items():
            pairs = [(-sum(f(p(count, t), p(other, t)) for t in kept), s) for s, other in sources.items() if s != source]
            terms = [(-f(p(count, t), p(whole, t)), t) for t in kept if count[t] and p(count, t) > p(whole, t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def divergence(spark, rows, **options):
    found = [tuple(r) for r in sd.source_divergence(spark.createDataFrame(rows, SCHEMA), **options).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_equals_plain_counts_on_odd_rows(spark):
    words = ["Wein", "straße", "ÉTÉ", "a1b2c", "the", "THE", "x_y", "日本語", "don't"]
    rows = [
        (k, " ".join(words[(k * j) % len(words)] for j in range(k % 13)), ["en", "de", None][k % 3], f"s{k % 4}", "clash", "clash")
        for k in range(120)
    ]
    rows += [(1, None, "en", "s0", None, None), (None, "", None, None, None, None), (7, "only here", "xx", "alone", None, None),
             (8, "no term is common", "fr", "s1", None, None), (9, "123 456", "fr", "s2", None, None)]
    assert divergence(spark, rows, min_documents=5, top_terms=3) == plain_divergence(rows, 5, 3)


def test_terms_in_several_buckets_and_counts_sent_in_parts(spark, monkeypatch):
    monkeypatch.setattr(sd, "_TERMS_PER_BUCKET", 7)
    rows = [(k, " ".join("w" + "abcdefghij"[(k + j) % 10] + "klmno"[k * j % 5] for j in range(20)), "en", f"s{k % 5}", "", "") for k in range(60)]
    assert divergence(spark, rows, min_documents=2) == plain_divergence(rows, 2, 10)


def test_long_text_is_counted_whole():
    text = ("Über den Wolken, " * 200_000).encode()
    assert sd.term_counts(text) == {"Über".encode(): 200_000, b"den": 200_000, b"wolken": 200_000}
    assert sd.term_counts(b"a" * 3_000_000) == {b"a" * 3_000_000: 1}


def test_no_documents(spark):
    assert divergence(spark, []) == set()
