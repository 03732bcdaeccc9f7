"""Each operator against a brute-force version, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import (
    language_model,
    line_dedup,
    mixing,
    neighbour_graph,
    pieces,
    quality_classifier,
    quality_rules,
    repeated_passages,
    similarity_join,
    token_counts,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def text_rows() -> list[tuple]:
    """Made-up texts: copies, near copies, repeated lines, very short, long, empty and NULL ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdéñß", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = prose(120)
    texts = [None, "", " \n\t", "one", "One", "a b", "x" * 900, "Menu\nHome\n" + prose(60), shared, shared]
    for _ in range(12):
        words = shared.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append("Menu\n" + " ".join(words))
    texts += [f"Menu\n{prose(rng.randint(40, 90))}\n{shared if k % 4 == 0 else 'Footer &'}" for k in range(30)]
    texts += ["### $$$ " * 60, "again and again " * 40, prose(6000)]
    return [(k, t, None if k % 9 == 0 else "hot" if k % 3 else f"s{k % 5}", "extra") for k, t in enumerate(texts)]


ROWS = text_rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id bigint, text string, source string, score string").repartition(3).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, source string, score string")


def test_rule_measures(docs, empty):
    def expected(t):
        words = WORD.findall(t or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(again))

    found = quality_rules.verdicts(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found} == {r[0]: expected(r[1]) for r in ROWS}
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in found)
    assert not any(r.kept and r.base_failed for r in found)
    assert all(r.kept for r in found if r.n_broken == 0)
    kept = quality_rules.accepted(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.doc_id for r in found if r.kept}
    assert quality_rules.verdicts(empty).count() == 0


def test_repeated_words_of_a_very_long_text(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(4_000_000)), lambda x: F.when(x % 1_000_000 < 3, "again").otherwise(x.cast("string")))
    long = spark.range(1).select(F.lit(1).alias("doc_id"), F.lit("s").alias("source"), F.array_join(words, " ").alias("text"))
    found = quality_rules.measures(long).first()
    # the first and last stretches have two and one of the words, the three between have three
    assert (found.n_words, found.n_repeat_words) == (4_000_000, 9)


def test_site_records_shrink_small_sites(spark):
    rows = [("good", int(k % 10 == 0)) for k in range(300)] + [("bad", int(k % 10 < 6)) for k in range(300)] + [("small", 1)]
    rates = {r.source: r.failure_rate for r in quality_rules.site_records(spark.createDataFrame(rows, "source string, n_broken int")).collect()}
    assert 0.1 < rates["good"] < 0.11 and 0.59 < rates["bad"] < 0.6 and 0.35 < rates["small"] < 0.9


def test_good_sites_may_break_one_rule(spark):
    words = " ".join(f"word{k}" for k in range(60))
    rows = [(k, site, words + " ########" * (k % 10 < bad)) for site, bad in (("good", 1), ("bad", 6)) for k in range(300)]
    found = quality_rules.verdicts(spark.createDataFrame(rows, "doc_id bigint, source string, text string")).collect()
    assert {(r.source, r.n_broken, r.kept) for r in found} == {("good", 0, True), ("good", 1, True), ("bad", 0, True), ("bad", 1, False)}


def test_line_dedup(docs, empty):
    texts = {(site, t) for _, t, site, _ in ROWS if t is not None}
    pages = Counter(site for site, _ in texts)
    lines = lambda t: {x for x in t.split("\n") if WORD.search(x)}

    def surely(n, total, errors=2):
        """The lowest share of pages from which ``n`` of ``total`` is no more than ``errors`` standard errors away."""
        return next(p for p in np.linspace(0, 1, 100_001) if n / total - p <= errors * math.sqrt(p * (1 - p) / total))

    common = lambda held: {k for k, n in held.items() if n > 1 and surely(n, pages[k[0]]) > 0.1}
    repeated = common(Counter((s, x) for s, t in texts for x in lines(t)))
    shared = {(s, t): {x for x in lines(t) if (s, x) in repeated} for s, t in texts}
    gone = common(Counter((s, x) for (s, t), found in shared.items() if 2 * sum(map(len, found)) <= sum(map(len, lines(t))) for x in found))
    keep = lambda site, x: (site, x) not in gone
    want = {k: t if t is None else "\n".join(x for x in t.split("\n") if keep(s, x)) for k, t, s, _ in ROWS}
    found = line_dedup.without_boilerplate(docs.withColumn("site", F.col("source")), 0.1, 2)
    assert {r.doc_id: r.text for r in found.collect()} == want and want != {r[0]: r[1] for r in ROWS}
    assert line_dedup.without_source_lines(docs).columns == docs.columns
    assert line_dedup.without_source_lines(empty).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    rng = random.Random(3)
    prose = lambda: " ".join(rng.choices(["sun", "sea", "sky", "air", "ice", "oak"], k=30))
    copied, edited = [prose() for _ in range(6)], [prose() for _ in range(6)]
    texts = [[prose(), prose()] for _ in range(40)] + [copied] * 40 + [[*edited[:5], f"{edited[5]} {k}"] for k in range(40)]
    rows = [(k, "s", "\n".join(["Menu", *lines])) for k, lines in enumerate(texts)]
    found = line_dedup.without_boilerplate(spark.createDataFrame(rows, "doc_id bigint, site string, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {k: "\n".join(lines) for k, lines in enumerate(texts)}


def test_small_sites_lose_their_menus(spark):
    rows = [(f"site of {n}", n, f"Menu\n{'Twice' if k < 2 else 'Once'} on {n if k < 2 else k}\nThe own text of page {k} of {n}") for n in (1, 2, 3, 4, 9, 30) for k in range(n)]
    found = line_dedup.without_boilerplate(spark.createDataFrame(rows, "site string, n int, text string")).collect()
    assert {r.n for r in found if "Menu" in r.text} == {1}
    # a line on two pages is site-wide only where these are half of all
    assert {r.n for r in found if "Twice" in r.text} == {1, 9, 30} and all("own text" in r.text for r in found)


def test_page_text(spark):
    html = "<title>T</title><script>x('<p>')</script><p>a &amp; <b>b</b><br>c</p><!-- no -->"
    row = spark.createDataFrame([(html, "HTTPS://u@Host.example:80/x")], "h string, u string").select(line_dedup.page_text(F.col("h")), line_dedup.site_of(F.col("u"))).first()
    assert tuple(row) == ("T\na & b\nc", "host.example")


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similarity_join(docs, empty, size, percent):
    def shingles(t):
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(t or "")]
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets, root = {r[0]: shingles(r[1]) for r in ROWS}, {r[0]: r[0] for r in ROWS}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    found = similarity_join.similar_documents(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), root[k]) for k in sets}
    assert similarity_join.similar_documents(empty, size, percent).count() == 0


def test_one_of_each_tells_rows_apart_by_id_and_text(spark):
    rng = random.Random(4)
    a, b, c, d, e = (" ".join(f"{x}{rng.randrange(10**6)}" for _ in range(60)) for x in "abcde")
    rows = [(None, a), (None, b), (None, b + " more"), (None, c), (None, c), (1, d), (1, e), (2, d + " more"), (3, a + " more"), (4, ""), (5, None), (5, None)]
    kept = similarity_join.one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    found = Counter((r.doc_id, (r.text or "")[:1]) for r in kept)
    assert found == Counter([(3, "a"), (None, "b"), (None, "c"), (1, "d"), (1, "e"), (4, ""), (5, "")])


def test_token_counts_match_greedy_search(docs):
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = pieces.read_model()
    known = {p.piece for p in proto.ModelProto.FromString(model).pieces if p.type == p.NORMAL}

    def greedy(word):
        n, word = 0, pieces.MARK + word
        while word:
            size = next((k for k in range(min(len(word), 40), 0, -1) if word[:k] in known), 0)
            n += 1 if size else len(word[0].encode())
            word = word[size or 1:]
        return n

    found = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.token_counts(docs, model).collect()}
    assert found == {k: (len(WORD.findall(t or "")), sum(map(greedy, WORD.findall(t or "")))) for k, t, *_ in ROWS}


def test_pieces_match_the_library_and_cover_the_text(docs):
    from sentencepiece import SentencePieceProcessor

    model = pieces.read_model()
    library = SentencePieceProcessor(model_proto=model)
    texts = {r[0]: r[1] or "" for r in ROWS}
    for r in pieces.encoded(docs, model).collect():
        data = texts[r.doc_id].encode()
        assert r.ids == library.encode(texts[r.doc_id], add_bos=True, add_eos=True)
        assert b"".join(data[a:b] for a, b in zip(r.starts, r.ends, strict=True)) == data
    coder = pieces.encoder(model)
    for text in (" a  b ", "▁ ▁a", "日本 🙂", "<s>\0\n"):
        assert coder.decode(np.frombuffer(coder.encode(text), "<u4")) == library.decode(library.encode(text))


def test_texts_are_segmented_together(monkeypatch):
    from sentencepiece import SentencePieceProcessor

    calls, library = [], SentencePieceProcessor(model_proto=pieces.read_model())
    coder = pieces.PieceEncoder(pieces.read_model())
    segment = coder.model.encode
    monkeypatch.setattr(coder, "model", type("Model", (), {"encode": lambda self, x, **options: calls.append(x) or segment(x, **options)})())
    monkeypatch.setattr(pieces, "encoder", lambda model: coder)
    rng = random.Random(3)
    texts = [None, "", "a ", "a  ", "  ", *("".join(rng.choices(["a", "b", "é", "🙂", " ", pieces.MARK, "\n"], k=rng.randint(1, 40))) for _ in range(500))]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    found = [ids for part in pieces.encode_batches(iter([batch]), b"") for ids in part.column("ids").to_pylist()]
    assert found == library.encode([t or "" for t in texts], add_bos=True, add_eos=True)
    assert len(calls) == 1


def test_digests_cover_ids_text_and_spans(spark, scratch_dir):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=pieces.read_model())
    texts = {r[0]: r[1] or "" for r in ROWS}
    spark.createDataFrame(ROWS, "doc_id bigint, text string, source string, score string").write.parquet(f"{scratch_dir}/documents.parquet")
    spans = {r.doc_id: [*r.starts, *r.ends] for r in pieces.encoded(spark.read.parquet(f"{scratch_dir}/documents.parquet"), pieces.read_model()).collect()}
    digest = lambda data: hashlib.sha256(data).hexdigest()
    for r in pieces.encoding_digests(spark, scratch_dir).collect():
        ids = library.encode(texts[r.doc_id], add_bos=True, add_eos=True)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), digest(np.array(ids, "<u4").tobytes()))
        assert r.decoded_sha256 == digest(library.decode(ids).encode())
        assert r.spans_sha256 == digest(np.array(spans[r.doc_id], "<u4").tobytes())


@pytest.mark.parametrize("crowd", [repeated_passages.CROWD, 2])
def test_repeated_passages(docs, empty, crowd):
    texts = {r[0]: (r[1] or "").encode() for r in ROWS}
    size = repeated_passages.LENGTH
    seen = Counter(t[i:i + size] for t in texts.values() for i in range(len(t) - size + 1))
    want = {}
    for k, t in texts.items():
        gone = set()
        for i in range(len(t) - size + 1):
            if seen[t[i:i + size]] > 1:
                gone.update(range(i, i + size))
        want[k] = len(gone), sum(i - 1 not in gone for i in gone), bytes(c for i, c in enumerate(t) if i not in gone)
    found = repeated_passages.without_repeats(docs, crowd).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == want
    assert repeated_passages.without_repeats(empty).count() == 0


def test_repeated_passages_of_texts_without_id(spark):
    rng = random.Random(7)
    passage, *around = ("".join(rng.choices("abcdefgh ", k=500)) for _ in range(5))
    rows = [(None, around[0] + passage + around[1]), (None, around[2] + passage), (1, passage + around[3])]
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.n_removed for r in found} == {500}


def test_language_model(docs, empty):
    found = {r.doc_id: r for r in language_model.scored(docs, chunk_bytes=5000).collect()}
    tokens = {k: [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(t or "")] + [""] for k, t, *_ in ROWS}
    seen = Counter(w for k, ws in tokens.items() if not found[k].held_out for w in ws)
    total, distinct = seen.total(), len(seen)
    for k, ws in tokens.items():
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws)
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (len(ws), sum(seen[w] > 0 for w in ws), total)
        assert found[k].base_score == pytest.approx(base) and found[k].score < 0
    assert language_model.scored(empty).count() == 0


def test_mix_meets_targets(spark, docs, empty):
    sizes = spark.createDataFrame([("a", 100, 1.0), ("b", 1000, 1.0), ("c", 0, 9.0), (None, 900, 2.0)], "source string, source_size bigint, weight double")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # "a" and the NULL source stop at twice their size, and the rest goes to "b"
    assert targets == pytest.approx({"a": 200, "b": 1000, "c": 0, None: 1800})
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns and sorted(mix.select("doc_id").collect()) == sorted(mixing.mixed(docs).select("doc_id").collect())
    assert mixing.mixed(empty).count() == 0


def test_mix_draws_texts_without_id_one_by_one(spark):
    docs = spark.createDataFrame([(None, "s", f"text {k}") for k in range(400)], "doc_id bigint, source string, text string")
    assert 540 < mixing.mixed(docs, share=1.5).count() < 660


def test_neighbours_are_found(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(600, 8)).astype(np.float32)
    points[50:80] = points[50]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = neighbour_graph.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    hits = 0
    for q in range(0, 600, 50):
        distance = np.sqrt(((points.astype(float) - points[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(600), distance)) if i != q][:10]
        hits += len(set(best) & set(found[found.query_id == q].vec_id))
    assert len(found) == 120 and hits >= 108


def test_classifier_learns_structure(spark):
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choices(["sun", "sea", "sky", "air"], k=40)) + (" ###" * 20 if k % 4 == 0 else ""), int(k % 4 != 0)) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = quality_classifier.fit_sample(table, table)
    scores = quality_classifier.scored(table.union(spark.createDataFrame([(999, None, 0)], table.schema)), model).toPandas().set_index("doc_id").score
    assert len(scores) == 401 and scores.between(0, 1).all()
    assert np.mean([(scores[k] >= 0.5) == bool(q) for k, _, q in rows]) > 0.95
