"""Spelling variants and source audit against brute force, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerflow.llm import source_audit, spelling


def near(a: str, b: str) -> bool:
    """True when one letter added, removed or replaced turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def expected_variants(words: list[str], least: int, ratio: int) -> dict:
    n = {w: k for w, k in Counter(words).items() if len(w) >= least and k > 1}
    close = {w: [v for v in n if near(v, w)] for w in n}
    best = {w: min(c, key=lambda v: (-n[v], v)) for w, c in close.items() if c}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(close[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize(("least", "letters", "part_words"), [(7, "abé", 50_000), (2, "abß", 50_000), (3, "ab", 20)])
def test_spelling_variants(spark, monkeypatch, least, letters, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    rng = random.Random(2)
    words = []
    for _ in range(900):
        word = "".join(rng.choices(letters, k=rng.randint(1, 10)))
        words += [word] * rng.choice([1, 2, 3, 30, 400])
    words += ["a" * 3000] * 2 + ["a" * 3001] * 20 + ["same" * 4] * 5
    rows = spark.createDataFrame([(w, "extra") for w in words] + [(None, None)], "word string, n string")
    found = spelling.variants(rows, min_letters=least, ratio=3).collect()
    want = expected_variants(words, least, 3)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == want
    assert len(found) == len(want) and len({w[1] for w in want.values()}) < len(want)


def test_letter_runs(spark):
    rows = [(1, "ÀB-cdefGHI jklmnopq1rstuvwxYZ", 0), (2, None, 0), (3, "", 0), (4, "Łabcdefg abcdefgh'ijklmnop", 0)]
    found = spelling.letter_runs(spark.createDataFrame(rows, "doc_id bigint, text string, word int")).collect()
    assert sorted(tuple(r) for r in found) == [(1, "cdefghi"), (1, "jklmnopq"), (1, "rstuvwxyz"), (4, "abcdefg"), (4, "abcdefgh"), (4, "ijklmnop")]
    assert spelling.variants(spark.createDataFrame([], "word string")).count() == 0


def expected_audit(rows: list[tuple], min_docs: int, top: int) -> list[tuple]:
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)})))
            for _, text, lang, source in rows]
    result = []
    for lang in {d[0] for d in docs}:
        held = Counter(t for x, _, terms in docs if x == lang for t in set(terms))
        kept = sorted((t for t, n in held.items() if n >= min_docs), key=str.encode)
        count = defaultdict(Counter)
        for x, source, terms in docs:
            if x == lang:
                count[source].update(t for t in terms if held[t] >= min_docs)
        whole = sum(count.values(), Counter())
        rates = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (c.total() + 2 * len(kept)) for t in kept}
        p, all_of = {s: rates(c) for s, c in count.items()}, rates(whole)
        far = lambda a, b: (a - b) ** 2 // (a + b)
        for s in count:
            pairs = [(sum(far(p[s][t], p[o][t]) for t in kept), o) for o in count if o != s]
            terms = [(far(p[s][t], all_of[t]), t) for t in kept if count[s][t] and p[s][t] > all_of[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                order = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                result += [(lang, s, part, item, value, k) for k, (value, item) in enumerate(order, 1)]
    return result


@pytest.mark.parametrize(("min_docs", "top"), [(3, 10), (2, 4), (10**6, 10)])
def test_source_audit(spark, min_docs, top):
    rng = random.Random(8)
    words = ["".join(rng.choices("abAßé中𝒳", k=rng.randint(1, 4))) for _ in range(80)]
    rows = [(k, " ".join(rng.choices(words[k % 7:], k=rng.randint(0, 30))) + ", 7!", rng.choice(["en", "de", None]), rng.choice(["a", "b", "ü", "Z", None]))
            for k in range(220)]
    rows += [(1, None, "en", "empty"), (2, "", "fr", "only"), (3, "12 !", "de", "a"), (4, "x", "xx", "1"), (4, "x", "xx", "2"), *rows[:5]]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id bigint, text string, lang string, source string, term string")
    found = source_audit.audit(docs, min_docs, top).collect()
    assert sorted(tuple(r) for r in found) == sorted(expected_audit(rows, min_docs, top))
    assert source_audit.audit(docs.limit(0)).count() == 0
