"""The language model, the source mix and the quality classifier equal plain calculations of the same quantities."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import language_model, mixing, quality_classifier

END = None


def _sentences(count):
    """Texts in which some words mostly follow certain others."""
    rng = random.Random(11)
    texts = []
    for _ in range(count):
        word, text = rng.randrange(40), []
        for _ in range(rng.randrange(30)):
            text.append(f"W{word}" if rng.random() < 0.2 else f"w{word}")
            word = (word * 3 + 1) % 40 if rng.random() < 0.6 else rng.randrange(40)
        texts.append(" ".join(text))
    return texts


def _interpolated(texts):
    """Scores of a two-word model whose weights are fitted token by token.

    For the fitting, chances are rounded to quarters of a doubling of the uniform chance.
    """
    tokens = {i: [*text.lower().split(), END] for i, text in texts.items()}
    fold = {i: zlib.crc32(str(i).encode()) % 5 for i in texts}

    def model(ids):
        words = Counter(t for i in ids for t in tokens[i])
        pairs = Counter(p for i in ids for p in zip([END, *tokens[i]], tokens[i]))
        total = sum(words.values())

        def parts(before, token):
            after = pairs[before, token] / words[before] if words[before] else 0
            return int(math.log2(words[before] + 1)), (after, words[token] / total, 1 / (len(words) + 1))
        return parts

    part = model([i for i in texts if fold[i] not in (1, 2)])
    seen = defaultdict(list)
    for i in texts:
        if fold[i] == 2:
            for pair in zip([END, *tokens[i]], tokens[i]):
                bucket, (*chances, even) = part(*pair)
                seen[bucket].append([even * 2 ** (round(4 * math.log2(p / even)) / 4) if p else 0 for p in chances] + [even])
    weights = defaultdict(lambda: np.full(3, 1 / 3))
    for bucket, chances in seen.items():
        for _ in range(60):
            share = weights[bucket] * np.array(chances)
            weights[bucket] = (share / share.sum(1, keepdims=True)).mean(0)
    whole = model([i for i in texts if fold[i] != 1])
    scores = {}
    for i in texts:
        found = [whole(*pair) for pair in zip([END, *tokens[i]], tokens[i])]
        scores[i] = sum(math.log10(weights[bucket] @ np.array(chances)) for bucket, chances in found)
    return scores


@pytest.mark.parametrize("chunk_bytes", [2_000, 5 << 20])
def test_language_model_scores(spark, chunk_bytes):
    texts = dict(enumerate(_sentences(400)))
    got = {r.doc_id: r.score for r in language_model.scored(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), chunk_bytes).collect()}
    want = _interpolated(texts)
    assert got == pytest.approx(want, rel=1e-9)


def _targets(sizes, weights):
    """Hand out 150% of all words by weight; what exceeds twice a source's size goes round again."""
    targets, open_sources, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if left * weights[s] / total > 2 * sizes[s]}
        if not over:
            return targets | {s: left * weights[s] / total for s in open_sources}
        targets |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2.0 * sizes[s] for s in over)
        open_sources -= over
    return targets


def test_mixing_report(spark, scratch_dir):
    rng = random.Random(5)
    names = ["b", "a", "é", "Z", None, "c"]
    rows = [(i, rng.choices(names, [50, 5, 20, 10, 5, 1])[0], " ".join(["word"] * rng.randrange(20))) for i in range(6000)]
    rows += [(6000, "c", None), (6001, "empty", None)]
    spark.createDataFrame(rows, "doc_id bigint, source string, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    order = sorted((s for s in sizes if s is not None)) + [None]
    targets = _targets(sizes, {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)})

    report = mixing.mixing_report(spark, scratch_dir).collect()
    assert sorted((r.doc_id, r.source or "", r.size) for r in report) == [(i, s or "", len((t or "").split())) for i, s, t in rows]
    taken = Counter()
    for r in report:
        rate = targets[r.source] / sizes[r.source] if sizes[r.source] else 0
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert r.taken in (math.floor(rate + 1e-9) * r.size, math.ceil(rate - 1e-9) * r.size)
        taken[r.source] += r.taken
    for source, target in targets.items():
        squares = sum(r.size ** 2 for r in report if r.source == source)
        assert abs(taken[source] - target) <= 4 * 0.5 * math.sqrt(squares) + 1e-6
    assert sorted(map(repr, report)) == sorted(map(repr, mixing.mixing_report(spark, scratch_dir).collect()))


def test_mix_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(i, "s", "a b c", 7, 8.5, "t", i) for i in range(50)],
                                 "doc_id bigint, source string, text string, copies int, rate double, target string, source_size bigint")
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns
    rows = mix.collect()
    assert 50 <= len(rows) <= 100 and set(rows) <= set(docs.collect())


def test_classifier_adds_up_all_pairs():
    texts = ["one two three, two!", "", None, "# list\n- a\n- b\n" * 3, "word " * 40]
    x = quality_classifier.features(pa.array(texts, pa.string()))
    rng = np.random.default_rng(2)
    shape = quality_classifier.N_FEATURES, quality_classifier.RANK
    model = quality_classifier.Model(0.3, rng.normal(size=shape[0]), rng.normal(size=shape))
    for n, score in enumerate(quality_classifier.raw_scores(model, x)[0]):
        own = range(x.first[n], x.first[n + 1])
        pairs = sum(model.factors[x.index[i]] @ model.factors[x.index[j]] * x.value[i] * x.value[j] for i, j in combinations(own, 2))
        assert score == pytest.approx(0.3 + sum(model.weight[x.index[i]] * x.value[i] for i in own) + pairs)


def test_classifier_learns_nothing_from_held_out_labels(spark):
    docs = spark.createDataFrame([(i, f"text {i % 7} " * (i % 5)) for i in range(300)], "doc_id bigint, text string")
    held_out = {i for i in range(300) if zlib.crc32(str(i).encode()) % 3 == 1}
    models = [quality_classifier.fit_sample(docs, spark.createDataFrame([(i, (i % 2) ^ (flip and i in held_out)) for i in range(300)], "doc_id bigint, quality int"))
              for flip in (0, 1)]
    assert models[0].bias == models[1].bias and (models[0].weight == models[1].weight).all()
    assert (models[0].weight != 0).any()


def test_classifier_on_empty_and_one_sided_input(spark):
    docs = spark.createDataFrame([(0, "a text"), (1, None), (2, "a text"), (2, "a text")], "doc_id bigint, text string")
    for labels, side in (([], 0.5), ([(0, 1), (2, 1)], 1.0), ([(0, 0), (2, 0)], 0.0)):
        model = quality_classifier.fit_sample(docs, spark.createDataFrame(labels, "doc_id bigint, quality int"))
        scores = [r.score for r in quality_classifier.scored(docs, model).collect()]
        assert len(scores) == 4 and scores == pytest.approx([side] * 4, abs=0.01)
    assert quality_classifier.scored(docs.limit(0), model).count() == 0
