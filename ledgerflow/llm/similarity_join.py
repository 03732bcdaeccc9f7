"""Join documents whose sets of word shingles overlap, through a token-group matrix.

Documents with equal sets count as one. The others are put into groups of similar documents, and
a group keeps the union of its members' shingles, a row of the matrix. A document can only be as
similar to a member as its overlap with that union allows, so groups below the bound stay closed;
in the others it is compared with every member. Which groups a document meets at all is decided by
MinHash bands, set so that a pair at the threshold is missed with a probability of at most 1e-9.
Large groups are split, and the documents that meet them are dealt out, by number of shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.store import stored
from ledgerflow.llm.text import mix, slices, utf8, words
from ledgerflow.operators.joins import sized_broadcast

MISSED = 1e-9
TASK_SHINGLES = 1 << 18  # of a group's members, and of the documents compared with them, in one task


def banding(percent: int) -> tuple[int, int]:
    """Number of bands and of MinHashes in each, for pairs of at least ``percent`` similarity."""
    similar = percent / 100
    if similar >= 1:
        return 1, 1
    rows = max(1, math.floor(math.log(0.5) / math.log(similar)))
    return math.ceil(math.log(MISSED) / math.log1p(-similar**rows)), rows


@lru_cache(4)
def min_hash_keys(count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z lower-cased.

    A text of fewer than ``size`` words has one shingle, its whole sequence; without words none.
    """
    data, offsets = utf8(column)
    found = words(data, offsets)
    count = np.bincount(found.text, minlength=len(column)) if len(column) else np.zeros(0, np.int64)
    first = np.concatenate([[0], np.cumsum(count)]).astype(np.int64)
    total = len(found.hash)
    joined = np.zeros(total, np.uint64)
    for k in range(size):
        factor = np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64))
        ahead = found.hash[k:] * factor
        if k:  # only words of the same text follow
            ahead[found.text[k:] != found.text[: max(total - k, 0)]] = 0
        joined[: max(total - k, 0)] += ahead
    joined = mix(joined)
    return [np.unique(joined[a:max(b - size + 1, min(a + 1, b))]) for a, b in zip(first[:-1], first[1:], strict=True)]


def sketch_batches(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    bands, rows = banding(percent)
    keys = min_hash_keys(bands * rows)
    weights = min_hash_keys(rows + 1)[:rows]
    for batch in slices(batches, "text"):
        n, one, two, signs = [], [], [], []
        for tokens in shingle_sets(batch.column("text"), size):
            n.append(len(tokens))
            one.append(int(mix(tokens).sum(dtype=np.uint64).view(np.int64)))
            two.append(int(mix(tokens ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)))
            least = np.full(len(keys), ~np.uint64(0))
            for at in range(0, len(tokens), 2048):
                np.minimum(least, (tokens[at:at + 2048, None] * keys).min(0), out=least)
            sign = mix((mix(least).reshape(bands, rows) * weights).sum(1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
            signs.append(sign.view(np.int64) if len(tokens) else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()),
             pa.array(signs, pa.list_(pa.int64()))], ["doc_id", "n", "one", "two", "bands"])


def token_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = [x.view(np.int64) for x in shingle_sets(batch.column("text"), size)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "tokens"])


def open_group(table: pa.Table, percent: int) -> pa.Table:
    """Links between a group's members and the documents that meet it, as ``id, root, links``.

    ``root`` is one document of those linked here, directly or through others.
    """
    ids = table["id"].to_numpy()
    member = table["member"].to_numpy()
    sets = table["tokens"].combine_chunks()
    at, tokens = sets.offsets.to_numpy(), sets.values.to_numpy()
    size = np.diff(at)
    order = np.flatnonzero(member)
    held = np.concatenate([tokens[at[i]:at[i + 1]] for i in order])
    owner = np.repeat(np.arange(len(order)), size[order])
    rank = np.argsort(held, kind="stable")
    held, owner = held[rank], owner[rank]
    union, first = np.unique(held, return_index=True)  # the group's row of the matrix
    last = np.append(first[1:], len(held))
    inside = set(ids[order].tolist())
    root = {int(i): int(i) for i in ids}
    links = dict.fromkeys(root, 0)

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for i in np.flatnonzero(~member):
        own = tokens[at[i]:at[i + 1]]
        place = np.minimum(np.searchsorted(union, own), len(union) - 1)
        place = place[union[place] == own]
        if 100 * len(place) < percent * len(own):
            continue  # no member can be similar enough
        run = last[place] - first[place]
        rows = np.repeat(first[place] - np.cumsum(run) + run, run) + np.arange(run.sum())
        common = np.bincount(owner[rows], minlength=len(order))
        near = ids[order[100 * common >= percent * (len(own) + size[order] - common)]]
        if ids[i] in inside:
            near = near[near < ids[i]]  # the pair is seen from both sides
        for other in near.tolist():
            links[other] += 1
            links[int(ids[i])] += 1
            root[top(other)] = top(int(ids[i]))
    kept = [x for x in links if links[x]]
    return pa.table({"id": pa.array(kept, pa.int64()), "root": pa.array([top(x) for x in kept], pa.int64()),
                     "links": pa.array([links[x] for x in kept], pa.int64())})


def similar_links(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """``id, root, links`` rows for the documents ``id, n, bands`` that have a similar one."""
    hits = sets.select("id", "n", F.explode("bands").alias("band"))
    shared = hits.groupBy("band").agg(F.min("id").alias("leader"), F.count("*").alias("hits")).where("hits > 1").drop("hits")
    met = stored(hits.join(shared, "band"), "band-hits")
    # a group is named by the smallest document that its members meet, and split by size
    grouped = met.groupBy("id").agg(F.first("n").alias("n"), F.min("leader").alias("leader"))
    parts = grouped.groupBy("leader").agg(F.ceil(F.sum("n") / TASK_SHINGLES).alias("parts"))
    members = stored(grouped.join(parts, "leader").select(
        "id", "n", F.struct("leader", F.pmod(F.xxhash64("id"), "parts").alias("part")).alias("group")), "groups")
    placed = met.select("id", "n", "band").join(members.select("id", "group"), "id")
    reached = placed.select("band", F.col("group").alias("to")).distinct()
    meetings = stored(placed.join(reached, "band").where("group >= to").select("id", "n", "to").distinct(), "group-meetings")
    shares = meetings.groupBy("to").agg(F.ceil(F.sum("n") / TASK_SHINGLES).alias("shares"))
    asked = meetings.join(shares, "to").select("id", "to", F.pmod(F.xxhash64("id", F.lit(1)), "shares").alias("share"), F.lit(False).alias("member"))
    held = members.join(shares, members["group"] == shares["to"]).select(
        "id", "to", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shares") - 1)).alias("share"), F.lit(True).alias("member"))
    wanted = members.select(F.col("id").alias("wanted"))
    texts = docs.join(sized_broadcast(wanted), docs["doc_id"] == F.col("wanted"), "left_semi")
    tokens = texts.mapInArrow(partial(token_batches, size=size), "id bigint, tokens array<bigint>")
    # a repeated row has the same text, so one of its sets is enough
    tokens = stored(tokens, "shingles").dropDuplicates(["id"])
    return (asked.union(held).join(tokens, "id").groupBy("to", "share")
            .applyInArrow(lambda table: open_group(table, percent), "id bigint, root bigint, links bigint"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for each row of ``docs`` (``doc_id, text``).

    Documents link when their shingle sets have at least ``percent`` of their union in common.
    ``component_id`` is the smallest id that links reach, ``n_links`` the number of different sets
    that the document's set links with. Texts without words are alone. Ids are whole numbers;
    rows that share an id should share their text. Extra columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketch = stored(docs.mapInArrow(partial(sketch_batches, size=size, percent=percent),
                                    "doc_id bigint, n bigint, one bigint, two bigint, bands array<bigint>"), "sketches")
    equal = ["n", "one", "two"]
    sets = stored(sketch.where("n > 0").groupBy(*equal).agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "distinct-sets")
    links = stored(similar_links(docs, sets, size, percent), "similar-sets")
    found = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("id").agg(F.sum("links").alias("n_links"))
    classes = (sets.select(*equal, "id").join(found, F.col("id") == F.col("node"), "left").drop("node").join(counted, "id", "left")
               .select(*equal, F.coalesce("component", "id").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    return sketch.drop("bands").join(classes, equal, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` in its own columns with one document, that of the smallest id, of each linked group.

    Documents are told apart by id and text, so ids may be NULL or shared by different texts. An id
    comes before NULL. Texts without words aren't linked; only rows with equal id and text are one.
    """
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    rows = stored(docs.groupBy("doc_id", text_hash.alias("hash")).count(), "document-rows")
    found = similar_documents(docs.select(text_hash.alias("doc_id"), "text"), size, percent).where("n_shingles > 0")
    groups = stored(found.groupBy(F.col("doc_id").alias("hash")).agg(F.min("component_id").alias("component")), "similar-documents")
    order = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "hash")
    first = rows.groupBy("hash").agg(F.min(order).alias("row")).join(groups, "hash")
    chosen = first.groupBy("component").agg(F.min("row").alias("row")).select(F.col("row.doc_id").alias("__id"), F.col("row.hash").alias("__hash"))
    same = lambda left, right: left["doc_id"].eqNullSafe(right["__id"]) & (left["hash"] == right["__hash"])
    worded = rows.join(groups, "hash", "left_semi")
    removed = stored(worded.join(chosen, same(worded, chosen), "left_anti").select(F.col("doc_id").alias("__id"), F.col("hash").alias("__hash")), "removed-documents")
    kept = docs.join(sized_broadcast(removed), docs["doc_id"].eqNullSafe(removed["__id"]) & (text_hash == removed["__hash"]), "left_anti")
    if rows.where("count > 1").take(1):
        kept = kept.withColumn("__hash", text_hash).dropDuplicates(["doc_id", "__hash"]).drop("__hash")
    return kept


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet"), size=3, percent=90)
