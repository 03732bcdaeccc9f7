"""Remove passages that occur more than once in a corpus, byte for byte.

Every passage of ``LENGTH`` bytes picks an anchor inside itself, the piece of ``GRAM`` bytes with
the smallest hash, so equal passages pick equal anchors. Neighbouring passages share an anchor and
form one context, and only contexts whose anchors occur again can hold repeats. Contexts that are
equal throughout are repeats as a whole. Those that differ somewhere are gathered by anchor and
indexed: a Burrows-Wheeler transform of the gathered text is cut into runs, and the length of the
match with the next suffix in order is sampled where a run begins or ends. Elsewhere a match is one
byte shorter than at the position before, so reading the text once gives all match lengths.

A passage that stands in very many different surroundings gives its anchor more contexts than one
task should index. The passages of such crowded anchors are counted by hash instead, which adds up
before the shuffle and finds the same repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.store import stored
from ledgerflow.llm.text import mix, prefix_hashes, slices, span_hashes, utf8

LENGTH = 400
GRAM = 64
INDEX_BYTES = 1 << 18  # of contexts indexed together; small enough for a processor's cache
CROWD = 4096  # contexts of one anchor, of up to 736 bytes each, that are still indexed
PASSAGE_ROWS = 2048  # contexts whose passages are hashed at once

CONTEXT = "doc_id {}, text_hash bigint, anchor bigint, context bigint, first int, last int"


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each window of ``width`` values."""
    n = len(values)
    room = -(-n // width) * width
    blocks = np.full(room, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    so_far = np.minimum.accumulate(blocks, 1).ravel()
    to_come = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(to_come[: n - width + 1], so_far[width - 1: n])


def context_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts of each text: its anchor's hash, its own, and where its first and last passages start."""
    for batch in slices(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        if len(data) < LENGTH:
            continue
        sums = prefix_hashes(data)
        at = np.arange(len(data) - GRAM + 1)
        grams = span_hashes(sums, at, at + GRAM)
        # the first of the smallest hashes counts, so the position takes the low half
        chosen = smallest((grams & ~np.uint64(0xFFFFFFFF)) | at.astype(np.uint64), LENGTH - GRAM + 1) & np.uint64(0xFFFFFFFF)
        start = np.arange(len(chosen))
        text = np.searchsorted(offsets, start, "right") - 1
        inside = start + LENGTH <= offsets[text + 1]
        start, text, chosen = start[inside], text[inside], chosen[inside].astype(np.int64)
        if not len(start):
            continue
        new = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])]))
        last = start[np.append(new[1:], len(start)) - 1]
        first, anchor, owner = start[new], chosen[new], text[new]
        whole = span_hashes(sums, first, last + LENGTH)
        context = mix(whole + (anchor - first).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        ids = batch.select(["doc_id", "text_hash"]).take(pa.array(owner))
        yield pa.RecordBatch.from_arrays(
            [*ids.columns, pa.array(grams[anchor].view(np.int64)), pa.array(context.view(np.int64)),
             pa.array((first - offsets[owner]).astype(np.int32)), pa.array((last - offsets[owner]).astype(np.int32))],
            ["doc_id", "text_hash", "anchor", "context", "first", "last"])


def cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted contexts of each text."""
    for batch in slices(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        wanted = batch.column("wanted")
        owner = np.repeat(np.arange(batch.num_rows), np.diff(wanted.offsets.to_numpy()))
        spans = wanted.flatten()
        first, last = (spans.field(c).to_numpy() for c in ("first", "last"))
        parts = [data[offsets[i] + a:offsets[i] + b + LENGTH].tobytes() for i, a, b in zip(owner, first, last, strict=True)]
        ids = batch.select(["doc_id", "text_hash"]).take(pa.array(owner))
        yield pa.RecordBatch.from_arrays([*ids.columns, spans.field("anchor"), spans.field("first"), spans.field("single"), spans.field("crowded"), pa.array(parts, pa.binary())],
                                         ["doc_id", "text_hash", "anchor", "first", "single", "crowded", "bytes"])


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values in a row, and where each value starts."""
    parts = [np.frombuffer(x.as_py(), np.uint8) for x in column]
    return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])])


def passage_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Start and hash of every passage of the contexts."""
    for whole in batches:
        for row in range(0, whole.num_rows, PASSAGE_ROWS):
            batch = whole.slice(row, PASSAGE_ROWS)
            data, first = joined(batch.column("bytes"))
            start = np.arange(len(data))
            owner = np.searchsorted(first, start, "right") - 1
            inside = start + LENGTH <= first[owner + 1]
            start, owner = start[inside], owner[inside]
            passage = span_hashes(prefix_hashes(data), start, start + LENGTH).view(np.int64)
            at = (batch.column("first").to_numpy()[owner] + start - first[owner]).astype(np.int32)
            ids = batch.select(["doc_id", "text_hash", "single"]).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([*ids.columns, pa.array(at), pa.array(passage)],
                                             ["doc_id", "text_hash", "single", "first", "passage"])


def suffix_order(data: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Suffixes in order, each up to its own end; equal ones stay in text order."""
    n, width = len(data), 7
    place = np.arange(n)
    key = np.zeros(n, np.int64)
    for k in range(width):
        ahead = place + k
        key = key << 9 | np.where(ahead < end, data[np.minimum(ahead, n - 1)].astype(np.int64) + 1, 0)
    longest = int((end - place).max())
    while True:
        order = np.argsort(key)
        ranked = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ranked[1:] != ranked[:-1]]))
        if width >= longest or rank[order[-1]] == n:
            return np.argsort(rank * (n + 1) + place)
        ahead = place + width
        key = rank * (n + 1) + np.where(ahead < end, rank[np.minimum(ahead, n - 1)], 0)
        width *= 2


def common_lengths(sums: np.ndarray, end: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common; 0 where below ``LENGTH``.

    Hashes of the first ``LENGTH`` bytes rule most pairs out, and bisection finds the rest.
    """
    lengths = np.zeros(len(a), np.int64)
    pairs = np.flatnonzero(np.minimum(end[a] - a, end[b] - b) >= LENGTH)
    pairs = pairs[span_hashes(sums, a[pairs], a[pairs] + LENGTH) == span_hashes(sums, b[pairs], b[pairs] + LENGTH)]
    a, b = a[pairs], b[pairs]
    low, high = np.full(len(a), LENGTH), np.minimum(end[a] - a, end[b] - b)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = span_hashes(sums, a, a + middle) == span_hashes(sums, b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    lengths[pairs] = low
    return lengths


def match_lengths(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each position, the longest match of its suffix with another, within the parts from ``first``.

    Matches of less than ``LENGTH`` bytes may come out shorter than they are.
    """
    n = len(data)
    end, at = np.repeat(first[1:], np.diff(first)), np.arange(n)
    order, sums = suffix_order(data, end), prefix_hashes(data)
    before = data.astype(np.int64)
    before = np.concatenate([before[-1:], before[:-1]])
    before[first[:-1]] = -1 - np.arange(len(first) - 1)  # a part's start ends every run
    before = before[order]
    breaks = np.flatnonzero(before[1:] != before[:-1])
    best = np.zeros(n, np.int64)
    for edge, other in ((breaks + 1, breaks), (breaks, breaks + 1)):  # run starts, then run ends
        sampled = np.zeros(n, bool)
        sampled[first[:-1]] = True
        sampled[order[0 if other is breaks else -1]] = True  # has no neighbour on that side
        sampled[order[edge]] = True
        length = np.zeros(n, np.int64)
        length[order[edge]] = common_lengths(sums, end, order[edge], order[other])
        source = np.maximum.accumulate(np.where(sampled, at, 0))
        best = np.maximum(best, length[source] - (at - source))
    return best


def index_contexts(table: pa.Table) -> pa.Table:
    """Spans of the contexts that occur once as a whole, but hold passages of another context."""
    table = table.combine_chunks()
    data, first = joined(table["bytes"])
    starts = np.flatnonzero(match_lengths(data, first) >= LENGTH)
    owner = np.searchsorted(first, starts, "right") - 1
    single = table["single"].to_numpy(zero_copy_only=False)[owner]
    starts, owner = starts[single], owner[single]
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (starts[1:] > starts[:-1] + 1)])) if len(starts) else np.zeros(0, np.int64)
    last = starts[np.append(new[1:], len(starts)) - 1] if len(starts) else new
    shift = table["first"].to_numpy()[owner[new]] - first[owner[new]]
    ids = table.select(["doc_id", "text_hash"]).take(pa.array(owner[new]))
    return pa.table([*ids.columns, pa.array((starts[new] + shift).astype(np.int32)), pa.array((last + shift).astype(np.int32))],
                    ["doc_id", "text_hash", "first", "last"])


def beside(docs: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """``docs`` with what was found in the same texts; a NULL id equals a NULL id."""
    found = found.withColumnsRenamed({"doc_id": "__id", "text_hash": "__hash"})
    same = docs["doc_id"].eqNullSafe(found["__id"]) & (docs["text_hash"] == found["__hash"])
    return docs.join(found, same, how).drop("__id", "__hash")


def repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc_id, text_hash, first, last``: ranges of starts of repeated passages."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(docs.mapInArrow(context_batches, CONTEXT.format(kind)), "contexts")
    span = F.struct("doc_id", "text_hash", "first", "last")
    kinds = stored(found.groupBy("anchor", "context").agg(F.count("*").alias("times"), F.min(span).alias("one")), "distinct-contexts")
    equal = found.join(kinds.where("times > 1").select("anchor", "context"), ["anchor", "context"], "left_semi")
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor", (F.col("kinds") > crowd).alias("crowded"))
    wanted = stored(kinds.join(several, "anchor").select("anchor", "one.*", (F.col("times") == 1).alias("single"), "crowded"), "mixed-contexts")
    size = wanted.where("not crowded").agg(F.sum(F.col("last") - F.col("first") + LENGTH)).first()[0] or 0
    by_text = wanted.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("anchor", "first", "last", "single", "crowded")).alias("wanted"))
    cut = stored(beside(docs, by_text).select("doc_id", "text_hash", "text", "wanted").mapInArrow(
        cut_batches, f"doc_id {kind}, text_hash bigint, anchor bigint, first int, single boolean, crowded boolean, bytes binary"), "context-bytes")
    indexed = (cut.where("not crowded").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(int(size // INDEX_BYTES) + 1)).alias("bucket"))
               .applyInArrow(lambda t: index_contexts(t), f"doc_id {kind}, text_hash bigint, first int, last int"))
    passages = cut.where("crowded").mapInArrow(passage_batches, f"doc_id {kind}, text_hash bigint, single boolean, first int, passage bigint")
    again = passages.groupBy("passage").agg(F.count("*").alias("times")).where("times > 1").select("passage")
    counted = passages.where("single").join(again, "passage", "left_semi").select("doc_id", "text_hash", "first", F.col("first").alias("last"))
    return equal.select("doc_id", "text_hash", "first", "last").union(indexed).union(counted)


def remove_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, offsets = utf8(batch.column("text"))
        rows = []
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            text = data[offsets[i]:offsets[i + 1]]
            edges = np.zeros(len(text) + 1, np.int64)
            for span in spans or []:
                edges[span["first"]] += 1
                edges[span["last"] + LENGTH] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(text), int(gone.sum()), runs, text[~gone].tobytes()))
        n, removed, runs, kept = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n, removed, runs)), pa.array(kept, pa.binary())],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each row of ``docs`` (``doc_id, text``).

    Removes every byte of a passage of ``LENGTH`` bytes that also starts anywhere else, in all its
    places. ``kept`` holds the remaining bytes; a cut may fall inside a character. NULL counts as
    empty. Repeated rows are texts of their own, so they remove each other. Extra columns are left
    out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    spans = repeats(rows, crowd).groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    return beside(rows, stored(spans, "repeated-spans"), "left").select("doc_id", "text", "spans").mapInArrow(
        remove_batches, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def unique_text(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once repeated passages are gone, as sizes and a fingerprint."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
