"""Find toxic spans with a linear-chain conditional random field, and score documents by them.

A tag, clean or toxic, is predicted for each run of letters. Its features are the hashed word, its
first and last letters, so that inflected forms count as well, and the tag before it. Forward and
backward messages give the probability of each tag. A document's score comes from the number of
toxic words to be expected in it and from the likeliest one; the spans say where they stand.

Where only whole documents are labelled, ``token_labels`` finds the words that set toxic documents
apart, and these become the labelled tokens that the field learns from. It then labels the toxic
documents itself and learns once more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import FOLD, mix, prefix_hashes, slices, span_hashes, utf8

FIT_DOCS = 2_000  # labelled documents that the model learns from, half of them toxic if there are enough
FIT_BYTES = 20_000  # longer ones are only scored
FOLDS, TEST_FOLD = 5, 0  # documents of one fold never teach the model, so they can test it
BUCKETS = 1 << 18  # of hashed features
STARTS, ENDS = (4, 5, 6, 7, 8), (5,)  # lengths in bytes of the word parts that are features
N_PARTS = 1 + len(STARTS) + len(ENDS)
EPOCHS, BATCH_WORDS = 12, 20_000

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

SPAN = "array<struct<start: int, end: int, score: double>>"


class Tokens(NamedTuple):
    """Runs of letters of many texts: the text each belongs to, its byte span, and its features."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    parts: np.ndarray


class Model(NamedTuple):
    weight: np.ndarray  # of each hashed feature, towards the toxic tag; the first one is always 0
    change: np.ndarray  # of each pair of tags that follow each other
    first: np.ndarray  # of each tag at the start of a text
    document: np.ndarray  # turns a text's figures into its log odds


def tokens(column: pa.Array) -> Tokens:
    """All tokens of the texts, A-Z in lower case. A part that a word is too short for is 0."""
    data, offsets = utf8(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = LETTER[data]
    before, after = inside[:-1].copy(), inside[1:].copy()
    before[offsets] = after[offsets] = False  # words end where texts do
    start, end = np.flatnonzero(inside[1:] & ~before), np.flatnonzero(inside[:-1] & ~after)
    sums, size = prefix_hashes(FOLD[data]), end - start
    spans = [(start, end, size > 0), *[(start, np.minimum(start + k, end), size >= k) for k in STARTS],
             *[(np.maximum(end - k, start), end, size >= k) for k in ENDS]]
    parts = [np.where(long, 1 + mix(span_hashes(sums, a, b) + np.uint64(k)) % np.uint64(BUCKETS - 1), 0) for k, (a, b, long) in enumerate(spans)]
    text = np.searchsorted(offsets, start, "right") - 1
    return Tokens(text, start - offsets[text], end - offsets[text], np.stack(parts, 1).astype(np.int32))


def messages(steps: np.ndarray) -> np.ndarray:
    """What each token learns from those before it: ``row k = row k-1 @ steps[k]``, scaled to sum 1.

    The chain is cut into about as many stretches as each has tokens. All stretches advance at
    once: first for the effect of each as a whole, then, knowing what enters it, for its tokens.
    """
    n = len(steps)
    width = int(np.ceil(np.sqrt(max(n, 1))))
    chain = np.tile(np.eye(2), (width * width, 1, 1))
    chain[:n] = steps
    chain = chain.reshape(width, width, 2, 2).transpose(1, 0, 2, 3).copy()
    whole = np.tile(np.eye(2), (width, 1, 1))
    for step in chain:
        whole = whole @ step
        whole /= whole.sum((1, 2), keepdims=True)
    state, entering = np.full(2, 0.5), np.empty((width, 2))
    for k in range(width):
        entering[k] = state
        state = state @ whole[k]
        state /= state.sum()
    found = np.empty((width, width, 2))
    for k, step in enumerate(chain):
        entering = entering[:, :1] * step[:, 0] + entering[:, 1:] * step[:, 1]
        entering /= entering.sum(1, keepdims=True)
        found[k] = entering
    return found.transpose(1, 0, 2).reshape(-1, 2)[:n]


def marginals(model: Model, text: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each token is toxic, and of each pair of tags (before, its own).

    Texts don't touch: the step into a text's first token is the same from either tag.
    """
    if not len(text):
        return np.zeros(0), np.zeros((0, 2, 2))
    score = np.clip(model.weight[parts].sum(1, dtype=float), -30, 30)
    begins = np.concatenate([[True], text[1:] != text[:-1]])
    steps = np.where(begins[:, None, None], model.first, model.change)
    steps[:, :, 1] += score[:, None]
    steps = np.exp(steps - steps.max((1, 2), keepdims=True))
    forward = messages(steps)
    backward = np.full((len(text), 2), 0.5)
    backward[:-1] = messages(steps[:0:-1].transpose(0, 2, 1))[::-1]
    own = forward * backward
    before = np.concatenate([np.full((1, 2), 0.5), forward[:-1]])
    pairs = before[:, :, None] * steps * backward[:, None, :]
    return own[:, 1] / own.sum(1), pairs / pairs.sum((1, 2), keepdims=True)


def token_labels(x: Tokens, toxic: np.ndarray) -> np.ndarray:
    """Label the tokens of toxic texts that have a feature typical of toxic texts.

    A feature is typical if its frequency in toxic texts is at least four times that in others, and
    more texts have it than chance explains (by the log likelihood ratio).
    """
    n, size = np.maximum(np.bincount(toxic, minlength=2), 1), len(toxic)
    pair = np.unique(x.parts.astype(np.int64) * size + x.text[:, None])
    held = np.stack([np.bincount(pair // size, (toxic[pair % size] == k).astype(float), BUCKETS) for k in (0, 1)], 1)
    share, both = held / n, held.sum(1, keepdims=True) / n.sum()
    gain = lambda a, b: a * np.log(np.maximum(a, 1e-9) / np.maximum(b, 1e-9))
    surprise = 2 * (n * (gain(share, both) + gain(1 - share, 1 - both))).sum(1)
    typical = (share[:, 1] > 4 * share[:, 0]) & (surprise > 25)
    typical[0] = False
    return (typical[x.parts].any(1) & (toxic[x.text] == 1)).astype(float)


def fit_tags(x: Tokens, label: np.ndarray, model: Model, epochs: int = EPOCHS) -> Model:
    """Raise the likelihood of the token labels by Adam, on some texts at a time."""
    used, place = np.unique(x.parts, return_inverse=True)
    place, k = place.reshape(x.parts.shape), len(used)
    values = np.concatenate([model.weight[used], model.change.ravel(), model.first])
    mean, spread, step = np.zeros_like(values), np.zeros_like(values), 0
    starts = np.flatnonzero(np.diff(x.text, prepend=-1))
    cuts = np.unique([*starts[np.searchsorted(starts, np.arange(0, len(label), BATCH_WORDS), "right") - 1], len(label)])
    batches = list(zip(cuts[:-1], cuts[1:], strict=True))
    for epoch in range(epochs):
        for a, b in batches:
            step += 1
            text, parts, tag = x.text[a:b], place[a:b], label[a:b]
            now = Model(values[:k], values[k:k + 4].reshape(2, 2), values[k + 4:], model.document)
            toxic, pairs = marginals(now, text, parts)
            error, inner = toxic - tag, text[1:] == text[:-1]
            counts = np.bincount(2 * tag[:-1][inner].astype(int) + tag[1:][inner].astype(int), minlength=4)
            begins = error[np.concatenate([[True], ~inner])].sum()
            slope = np.concatenate([np.bincount(parts.ravel(), np.repeat(error, N_PARTS), k), pairs[1:][inner].sum(0).ravel() - counts,
                                    [-begins, begins]]) / max(tag.sum(), 1) + 1e-4 * values
            slope[:k][used == 0] = 0
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope * slope - spread)
            values = values - 0.2 * (1 - epoch / epochs) * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    weight = np.zeros(BUCKETS)
    weight[used] = values[:k]
    return Model(weight, values[k:k + 4].reshape(2, 2), values[k + 4:], model.document)


def figures(text: np.ndarray, toxic: np.ndarray, n: int) -> np.ndarray:
    """For each text: 1, how many toxic words to expect, their share, and the likeliest one."""
    expected, words = np.bincount(text, toxic, n), np.bincount(text, minlength=n)
    most = np.zeros(n)
    np.maximum.at(most, text, toxic)
    return np.stack([np.ones(n), np.log1p(expected), np.sqrt(expected / np.maximum(words, 1)), most], 1)


def fit(x: Tokens, toxic: np.ndarray, share: float | None = None) -> Model:
    """Learn tags from texts labelled as a whole, then how a text's tags make it toxic.

    ``share`` is that of toxic texts where the model will be used, if not as here. Without texts of both labels every text gets the one known, or 0.5.
    """
    model = Model(np.zeros(BUCKETS), np.array([[2.0, -2.0], [0.0, 0.0]]), np.array([2.0, -2.0]), np.zeros(4))
    if len(np.unique(toxic)) < 2:
        return model._replace(document=np.array([10 * (2 * toxic.mean() - 1) if len(toxic) else 0, 0, 0, 0]))
    label = token_labels(x, toxic)
    model = fit_tags(x, label, model)
    found = marginals(model, x.text, x.parts)[0]
    model = fit_tags(x, np.where(toxic[x.text] == 1, np.maximum(label, found > 0.5), 0), model, EPOCHS // 2)
    known = figures(x.text, marginals(model, x.text, x.parts)[0], len(toxic))
    weight, mean = np.zeros(4), toxic.mean()
    share = mean if share is None else share
    counts = np.where(toxic == 1, share / mean, (1 - share) / (1 - mean))
    for _ in range(25):  # Newton's method on the log loss
        p = 1 / (1 + np.exp(-np.clip(known @ weight, -30, 30)))
        curve = (known * (counts * p * (1 - p))[:, None]).T @ known + 1e-2 * np.eye(4)
        weight -= np.linalg.solve(curve, known.T @ (counts * (p - toxic)) + 1e-2 * weight)
    return model._replace(document=weight)


def fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def fit_sample(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCS) -> Model:
    """Fit to at most ``most`` labelled documents outside the test fold, chosen by hash of their ids.

    Rows with a NULL id or label are left out, as are texts of more than ``FIT_BYTES``.
    """
    known = labels.select("doc_id", F.col("toxic").alias("label")).where((fold(F.col("doc_id")) != TEST_FOLD) & F.col("label").isin(0, 1))
    share = known.agg(F.avg("label")).first()[0]
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = known.where("label = 1").orderBy(*order).limit(most // 2).union(known.where("label = 0").orderBy(*order).limit(most // 2))
    rows = docs.select("doc_id", "text").where(F.octet_length("text") <= FIT_BYTES).join(F.broadcast(chosen), "doc_id")  # ``most`` rows
    found = rows.select("doc_id", "label", "text").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return fit(tokens(found["text"]), found["label"].to_numpy().astype(np.int64), share)


def tag_batches(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        x, n = tokens(batch.column("text")), batch.num_rows
        toxic = marginals(model, x.text, x.parts)[0]
        score = 1 / (1 + np.exp(-np.clip(figures(x.text, toxic, n) @ model.document, -30, 30)))
        bad = np.flatnonzero(toxic > 0.5)
        spans = pa.StructArray.from_arrays([pa.array(x.start[bad], pa.int32()), pa.array(x.end[bad], pa.int32()), pa.array(toxic[bad])], ["start", "end", "score"])
        first = pa.array(np.searchsorted(x.text[bad], np.arange(n + 1)), pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.ListArray.from_arrays(first, spans)], ["doc_id", "score", "spans"])


def tagged(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, spans`` for each row of ``docs``, from its text alone.

    ``spans`` lists the toxic words by their bytes in the UTF-8 text, each with its probability.
    NULL and empty texts have none, and get the score of a text without toxic words.
    """
    small = model._replace(weight=model.weight.astype(np.float32))  # 1 MB, whatever the input
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(partial(tag_batches, model=small), f"doc_id {kind}, score double, spans {SPAN}")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, and the words that make it so."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_sample(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return tagged(docs, model).select("doc_id", (fold(F.col("doc_id")) == TEST_FOLD).alias("held_out"), "score",
                                      (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
