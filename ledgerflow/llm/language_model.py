"""Score texts with a two-word language model smoothed by deleted interpolation.

The chance of a word mixes its share after the word before it, its share of all words, and a
uniform share. How much each counts depends on how often the word before was seen: the weights of
each such bucket are fitted by expectation-maximisation on a part of the training texts that was
left out of the counts. The final counts include that part.

Texts are dealt into chunks of bounded size. A chunk adds up its own words and word pairs and sends
one list of them to each range of hashes, where the lists of all chunks are totalled; it then gets
back the totals of just its own entries. Ranges without entries get nothing, so the number of lists
grows with the texts. So neither the vocabulary nor the model has to fit in one
place, and frequent words cost no more than rare ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.store import stored
from ledgerflow.llm.text import mix, slices, utf8, words

CHUNK_BYTES = 5 << 20
FOLDS, TEST_FOLD, LEFT_OUT_FOLD = 5, 1, 2
ROUNDS = 60  # of expectation-maximisation
END = np.uint64(0x5DEECE66D1234567)  # ends every text, and stands before its first word
STEPS = 4  # of a doubling, to which the fitting rounds the ratios of chances


class Totals(NamedTuple):
    """Words in the training texts, ends included, and how many of them differ."""

    tokens: int
    distinct: int


class Chunk(NamedTuple):
    """Tokens of a chunk: text of each, and places of the token, the one before and the pair in ``keys``."""

    text: np.ndarray
    token: np.ndarray
    before: np.ndarray
    pair: np.ndarray
    keys: np.ndarray


def read_chunk(table: pa.Table) -> Chunk:
    texts, tokens, first = [], [], 0
    for batch in slices(iter(table.select(["text"]).combine_chunks().to_batches()), "text"):
        found = words(*utf8(batch.column("text")))
        ends = np.cumsum(np.bincount(found.text, minlength=batch.num_rows))
        tokens.append(np.insert(found.hash, ends, END))
        texts.append(first + np.insert(found.text, ends, np.arange(batch.num_rows)))
        first += batch.num_rows
    text, token = np.concatenate(texts), np.concatenate(tokens)
    before = np.concatenate([[END], token[:-1]])
    # the lowest bit tells words from pairs
    single = mix(token) | np.uint64(1)
    pair = mix(before * np.uint64(0x9E3779B97F4A7C15) + token) & ~np.uint64(1)
    keys, place = np.unique(np.concatenate([single, pair]), return_inverse=True)
    n = len(token)
    # every text ends with END, so what stands before a text's first word is the last chunk token too
    ahead = np.concatenate([[place[n - 1]], place[:n - 1]])
    return Chunk(text, place[:n], ahead, place[n:], keys)


def count_chunk(table: pa.Table, ranges: int) -> pa.Table:
    """Counts of the chunk's words and pairs, one row for each range of hashes that holds any."""
    chunk = read_chunk(table)
    fold = table["fold"].to_numpy()[chunk.text]
    counts = []
    for chosen in ((fold != TEST_FOLD) & (fold != LEFT_OUT_FOLD), fold == LEFT_OUT_FOLD):
        counts.append(np.bincount(np.concatenate([chunk.token[chosen], chunk.pair[chosen]]), minlength=len(chunk.keys)).astype(np.int32))
    places = (chunk.keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    at = pa.array(np.append(first, len(places)), pa.int32())
    lists = [pa.ListArray.from_arrays(at, pa.array(x)) for x in (chunk.keys.view(np.int64), *counts)]
    return pa.table([pa.array(places[first].astype(np.int32)), pa.array([table["chunk"][0].as_py()] * len(first), pa.int32()), *lists],
                    ["range", "chunk", "keys", "kept", "left_out"])


def total_range(table: pa.Table, own: int) -> pa.Table:
    """For each chunk the totals of its keys; the row of chunk -1 has sums over all words.

    Only the first ``own`` chunks, which the weights are fitted on, need the totals without left-out texts.
    """
    table = table.combine_chunks()
    keys, kept, left_out = (table[c].combine_chunks() for c in ("keys", "kept", "left_out"))
    known, place = np.unique(keys.flatten().to_numpy().view(np.uint64), return_inverse=True)
    part, rest = (np.bincount(place, x.flatten().to_numpy(), len(known)).astype(np.int64) for x in (kept, left_out))
    sizes, word = pc.list_value_length(keys).to_numpy(), known & np.uint64(1) == 1
    fitted = table["chunk"].to_numpy() < own
    lists = []
    for total, wanted in ((part, fitted), (part + rest, np.ones(len(sizes), bool))):
        at = np.cumsum(np.concatenate([[0], sizes * wanted, [2]]))
        sums = [int(total[word].sum()), int((total[word] > 0).sum())]
        lists.append(pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate([total[place[np.repeat(wanted, sizes)]], sums]))))
    return pa.table([pa.array([*table["range"].to_pylist(), 0], pa.int32()), pa.array([*table["chunk"].to_pylist(), -1], pa.int32()), *lists],
                    ["range", "chunk", "part", "whole"])


def chances(chunk: Chunk, counts: np.ndarray, totals: Totals) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """For each token the bucket of the word before it, and its three chances."""
    before = counts[chunk.before]
    after = np.where(before > 0, counts[chunk.pair] / np.maximum(before, 1), 0.0)
    return np.log2(before + 1).astype(np.int64), after, counts[chunk.token] / max(totals.tokens, 1), 1 / (totals.distinct + 1)


def aligned(totals: pa.Table, column: str) -> np.ndarray:
    """Totals of a chunk's keys, in the order of the keys."""
    return totals.sort_by("range").combine_chunks()[column].combine_chunks().flatten().to_numpy()


def left_out_chances(table: pa.Table, totals: pa.Table, known: Totals) -> pa.Table:
    """How many left-out tokens have which chances, rounded, in each bucket."""
    chunk = read_chunk(table)
    bucket, after, alone, even = chances(chunk, aligned(totals, "part"), known)
    ratios = [np.where(p > 0, np.round(STEPS * np.log2(np.maximum(p, 1e-300) / even)) + 1000, 0).astype(np.int64) for p in (after, alone)]
    key, n = np.unique((bucket * 4096 + ratios[0]) * 4096 + ratios[1], return_counts=True)
    return pa.table({"bucket": key >> 24, "after": key >> 12 & 4095, "alone": key & 4095, "n": n})


def fit_weights(rows: list, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of the three chances for each bucket; a bucket without left-out tokens gets equal ones."""
    weights = np.full((64, 3), 1 / 3)
    if not rows:
        return weights
    bucket, after, alone, n = np.array(rows, np.int64).T
    ratio = [np.where(r > 0, 2.0 ** ((r - 1000) / STEPS), 0) for r in (after, alone)]
    parts = np.stack([*ratio, np.ones(len(n))], 1)
    for _ in range(rounds):
        share = weights[bucket] * parts
        share *= (n / share.sum(1))[:, None]
        sums = np.stack([np.bincount(bucket, s, 64) for s in share.T], 1)
        seen = sums.sum(1) > 0
        weights[seen] = np.maximum(sums[seen] / sums[seen].sum(1, keepdims=True), 1e-6)
    return weights / weights.sum(1, keepdims=True)


def score_chunk(table: pa.Table, totals: pa.Table, known: Totals, weights: np.ndarray) -> pa.Table:
    chunk, n = read_chunk(table), table.num_rows
    counts = aligned(totals, "whole")
    bucket, after, alone, even = chances(chunk, counts, known)
    mixed = weights[bucket, 0] * after + weights[bucket, 1] * alone + weights[bucket, 2] * even
    seen = counts[chunk.token]
    base = np.log10((seen + 0.5) / (known.tokens + 0.5 * (known.distinct + 1)))
    return pa.table({
        "doc_id": table["doc_id"], "held_out": pa.array(table["fold"].to_numpy() == TEST_FOLD),
        "n_tokens": np.bincount(chunk.text, minlength=n), "n_known": np.bincount(chunk.text[seen > 0], minlength=n),
        "train_tokens": np.full(n, known.tokens), "base_score": np.bincount(chunk.text, base, n), "score": np.bincount(chunk.text, np.log10(mixed), n)})


def fold(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS, F.lit(0)).cast("int")


def scored(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Log10 chances of each text of ``docs`` (``doc_id, text``) under a model of the training texts.

    ``score`` is the model's, ``base_score`` that of single words with half a count added. Texts of
    the test fold teach the model nothing. NULL counts as empty, which is one token, its end. A
    NULL id falls in the training part. Extra columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), fold(F.col("doc_id")).alias("fold"))
    size = rows.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    chunks = int(size // chunk_bytes) + 1
    own = chunks // FOLDS + 1  # chunks of the left-out texts, which are read on their own for the weights
    place = F.xxhash64("doc_id", "text")
    chunk = F.when(F.col("fold") == LEFT_OUT_FOLD, F.pmod(place, F.lit(own))).otherwise(F.pmod(place, F.lit(chunks)) + own)
    rows = rows.withColumn("chunk", chunk.cast("int"))
    counted = rows.groupBy("chunk").applyInArrow(
        lambda t: count_chunk(t, chunks), "range int, chunk int, keys array<bigint>, kept array<int>, left_out array<int>")
    totals = stored(counted.groupBy("range").applyInArrow(
        lambda t: total_range(t, own), "range int, chunk int, part array<bigint>, whole array<bigint>"), "word-totals")
    sums = totals.where("chunk = -1").select(*[F.sum(F.col(c)[i]) for c in ("part", "whole") for i in (0, 1)]).first()
    part, whole = Totals(sums[0] or 0, sums[1] or 0), Totals(sums[2] or 0, sums[3] or 0)
    lists = totals.where("chunk >= 0").select("range", "chunk", "whole").groupBy("chunk")
    left_out = (rows.where(F.col("fold") == LEFT_OUT_FOLD).groupBy("chunk").cogroup(totals.where((F.col("chunk") >= 0) & (F.col("chunk") < own)).select("range", "chunk", "part").groupBy("chunk"))
                .applyInArrow(lambda t, s: left_out_chances(t, s, part), "bucket bigint, after bigint, alone bigint, n bigint"))
    # rounded chances take a bounded number of values, however many tokens there are
    weights = fit_weights(left_out.groupBy("bucket", "after", "alone").agg(F.sum("n")).collect())
    return rows.groupBy("chunk").cogroup(lists).applyInArrow(
        lambda t, s: score_chunk(t, s, whole, weights),
        f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """How well a language model of the training documents predicts each document."""
    return scored(spark.read.parquet(f"{tables}/documents.parquet"))
