"""Score documents for quality with a factorisation machine.

A document's features are its hashed words, figures on its structure and its length. The model adds
a weight for each feature and, for each pair of features, the product of two short vectors. With
the identity ``2 * sum of pairs = square of sums - sum of squares`` a score takes time in
proportion to the features. The model is fitted to a sample of at most ``FIT_DOCS`` labelled
documents, taken by a hash of their ids, and every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import slices, utf8, words

FIT_DOCS = 8_000
BUCKETS = 1 << 14  # of hashed words
RANK = 8
EPOCHS = 12
FOLDS, TEST_FOLD = 3, 1  # documents of one fold never teach the model, so they can test it

# Characters whose share of a text describes its structure.
CLASSES = [b"#*$%&|<>", b"!?", b"0123456789", bytes(range(65, 91)), b"\n", b".,;:", b"{}[]()=_/\\"]
N_FEATURES = BUCKETS + len(CLASSES) + 4


class Features(NamedTuple):
    """Features of many texts: those of text i are at ``first[i]`` up to ``first[i + 1]``."""

    first: np.ndarray
    index: np.ndarray
    value: np.ndarray


class Model(NamedTuple):
    bias: float
    weight: np.ndarray
    factors: np.ndarray


def features(column: pa.Array) -> Features:
    """Hashed words with damped counts in a vector of length 1, then figures between 0 and about 1."""
    data, offsets = utf8(column)
    found, n = words(data, offsets), len(column)
    keys, counts = np.unique(found.text * BUCKETS + (found.hash % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    text, index, value = keys // BUCKETS, keys % BUCKETS, np.log1p(counts)
    value /= np.sqrt(np.bincount(text, value * value, n))[text]
    size, n_words = np.maximum(np.diff(offsets), 1), np.bincount(found.text, minlength=n)
    some = np.maximum(n_words, 1)
    figures = []
    for characters in CLASSES:
        member = np.zeros(256, np.int32)
        member[list(characters)] = 1
        total = np.concatenate([[0], np.cumsum(member[data])])
        figures.append(np.minimum(5 * (total[offsets[1:]] - total[offsets[:-1]]) / size, 2))
    same = np.zeros(len(found.hash), bool)
    same[1:] = (found.hash[1:] == found.hash[:-1]) & (found.text[1:] == found.text[:-1])
    figures += [np.log1p(n_words) / 8, np.log1p(np.diff(offsets)) / 10, np.bincount(text, minlength=n) / some, np.bincount(found.text[same], minlength=n) / some]
    at = np.searchsorted(text, np.arange(n + 1))
    k = len(figures)
    into = np.repeat(at[1:], k)  # the figures follow the words of their text
    return Features(at + k * np.arange(n + 1), np.insert(index, into, np.tile(BUCKETS + np.arange(k), n)),
                    np.insert(value, into, np.stack(figures, 1).ravel()))


def raw_scores(model: Model, x: Features) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of each text, and the sums of its features' vectors. No text lacks features."""
    if len(x.first) < 2:
        return np.zeros(0), np.zeros((0, RANK))
    vectors = model.factors[x.index] * x.value[:, None]
    sums = np.add.reduceat(vectors, x.first[:-1])
    squares = np.add.reduceat((vectors * vectors).sum(1), x.first[:-1])
    linear = np.add.reduceat(model.weight[x.index] * x.value, x.first[:-1])
    return model.bias + linear + 0.5 * ((sums * sums).sum(1) - squares), sums


def pick(x: Features, rows: np.ndarray) -> Features:
    size = np.diff(x.first)[rows]
    first = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(x.first[rows] - first[:-1], size) + np.arange(first[-1])
    return Features(first, x.index[at], x.value[at])


def fit(x: Features, label: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> Model:
    """Minimise the log loss by Adam on small batches; both labels weigh the same in total.

    Without examples of both labels the model gives everything the one it knows, or 0.5.
    """
    random = np.random.default_rng(seed)
    share = label.mean() if len(label) else 0.5
    state = np.zeros((N_FEATURES, RANK + 1))
    state[:, 1:] = random.normal(0, 0.02, (N_FEATURES, RANK))
    if share in (0, 1) or not len(label):
        return Model(float(np.clip(share - 0.5, -0.5, 0.5) * 20), np.zeros(N_FEATURES), np.zeros((N_FEATURES, RANK)))
    balance = np.where(label == 1, 0.5 / share, 0.5 / (1 - share))
    mean, spread, bias, step = np.zeros_like(state), np.zeros_like(state), 0.0, 0
    for epoch in range(epochs):
        order = random.permutation(len(label))
        for rows in np.array_split(order, max(1, len(order) // 128)):
            step += 1
            part = pick(x, rows)
            score, sums = raw_scores(Model(bias, state[:, 0], state[:, 1:]), part)
            error = balance[rows] * (1 / (1 + np.exp(-score)) - label[rows]) / len(rows)
            text = np.repeat(np.arange(len(rows)), np.diff(part.first))
            pull = (error[text] * part.value)[:, None]
            change = np.hstack([pull, pull * (sums[text] - part.value[:, None] * state[part.index, 1:])])
            slope = 1e-5 * state
            np.add.at(slope, part.index, change)
            mean += 0.1 * (slope - mean)
            spread += 0.001 * (slope * slope - spread)
            state -= 0.02 * (1 - epoch / epochs) * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
            bias -= 0.2 * error.sum()
    return Model(bias, state[:, 0].copy(), state[:, 1:].copy())


def fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def fit_sample(docs: DataFrame, labels: DataFrame, target: str = "quality", most: int = FIT_DOCS) -> Model:
    """Fit to at most ``most`` of the labelled documents outside the test fold, by hash of their ids.

    Rows with a NULL id or label are left out.
    """
    known = labels.select("doc_id", F.col(target).alias("label")).where((fold(F.col("doc_id")) != TEST_FOLD) & F.col("label").isin(0, 1))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``most`` rows

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = features(batch.column("text"))
            lists = [pa.ListArray.from_arrays(pa.array(x.first, pa.int32()), pa.array(v)) for v in (x.index.astype(np.int32), x.value.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label").cast(pa.int32()), *lists], ["doc_id", "label", "index", "value"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(extract, f"doc_id {kind}, label int, index array<int>, value array<float>").toArrow().sort_by("doc_id").combine_chunks()
    index, value = (found[c].combine_chunks() if found.num_rows else pa.array([], pa.list_(pa.int32())) for c in ("index", "value"))
    first = np.concatenate([[0], np.cumsum([len(v) for v in index])]).astype(np.int64)
    return fit(Features(first, index.flatten().to_numpy(), value.flatten().to_numpy().astype(float)), found["label"].to_numpy())


def score_batches(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        score = 1 / (1 + np.exp(-np.clip(raw_scores(model, features(batch.column("text")))[0], -30, 30)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` for each row of ``docs``, from its text alone; NULL counts as empty."""
    small = Model(model.bias, model.weight.astype(np.float32), model.factors.astype(np.float32))  # 0.6 MB, whatever the input
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(partial(score_batches, model=small), f"doc_id {kind}, score double")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is a good one, learned from the labelled documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_sample(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return scored(docs, model).select("doc_id", (fold(F.col("doc_id")) == TEST_FOLD).alias("held_out"), "score",
                                      (F.col("score") >= 0.5).cast("int").alias("predicted"))
