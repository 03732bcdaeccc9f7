"""The toxicity tagger against enumeration of all tag sequences, and on small made-up texts."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from ledgerflow.llm import toxicity as T


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    weight = np.concatenate([[0], rng.normal(0, 2, 40)])
    model = T.Model(weight, rng.normal(0, 1, (2, 2)), rng.normal(0, 1, 2), np.zeros(4))
    text = np.repeat([0, 1, 3, 4], [7, 1, 4, 6])
    parts = rng.integers(0, 41, (len(text), T.N_PARTS))
    toxic, pairs = T.marginals(model, text, parts)
    for t in np.unique(text):
        at, score = np.flatnonzero(text == t), weight[parts[text == t]].sum(1)
        total, own, both = 0.0, np.zeros(len(at)), np.zeros((len(at), 2, 2))
        for tags in product((0, 1), repeat=len(at)):
            p = np.exp(model.first[tags[0]] + score @ np.array(tags) + sum(model.change[a, b] for a, b in zip(tags, tags[1:], strict=False)))
            total += p
            own += p * np.array(tags)
            for k in range(1, len(at)):
                both[k, tags[k - 1], tags[k]] += p
        assert np.allclose(toxic[at], own / total) and np.allclose(pairs[at[1:]], both[1:] / total)


def made_up(seed: int, n: int) -> list[tuple]:
    """Invented words, with invented insults in every fourth text: some fixed, some with endings."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(["ta", "ri", "mo", "ne", "lü", "ko"], k=rng.randint(1, 4)))
    rows = []
    for k in range(n):
        words = [word() for _ in range(rng.randint(15, 60))]
        if k % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["Grobulk!", "zwackel" + word(), "(fnord)"]))
        rows.append((k, " ".join(words), int(k % 4 == 0), "extra"))
    return rows


def test_toxic_documents_and_spans(spark):
    odd = [(900, None, None, ""), (901, "", None, ""), (901, "", None, ""), (902, " 12 ", None, ""), (903, "ta ri mo " * 40_000 + "fnord Zwackelmo", None, "")]
    schema = "doc_id bigint, text string, toxic int, score string"
    rows = spark.createDataFrame(made_up(1, 600) + odd, schema)
    model = T.fit_sample(rows, rows)
    fresh = made_up(2, 400)
    found = {r.doc_id: r for r in T.tagged(spark.createDataFrame(fresh, schema), model).collect()}
    right = [(found[k].score >= 0.5) == toxic for k, _, toxic, _ in fresh]
    assert np.mean(right) > 0.98
    for k, text, toxic, _ in fresh:
        words = {text.encode()[s.start:s.end].decode().lower() for s in found[k].spans}
        assert toxic or not words
        assert all(w in ("grobulk", "fnord") or w.startswith("zwackel") for w in words)
    some = T.tagged(rows.where("doc_id >= 900"), model).collect()
    assert len(some) == 5 and len({r.score for r in some if r.doc_id < 903}) == 1 and all(not r.spans for r in some if r.doc_id < 903)
    assert [(s.start, s.end) for s in next(r for r in some if r.doc_id == 903).spans] == [(360_000, 360_005), (360_006, 360_015)]
    assert T.tagged(rows.limit(0), model).count() == 0


@pytest.mark.parametrize(("label", "score"), [(0, 0.0), (1, 1.0), (None, 0.5)])
def test_labels_of_one_kind(spark, label, score):
    rows = spark.createDataFrame([(k, "some text", label) for k in range(9)], "doc_id int, text string, toxic int")
    found = T.tagged(rows, T.fit_sample(rows, rows)).collect()
    assert len(found) == 9 and all(abs(r.score - score) < 1e-3 for r in found)
