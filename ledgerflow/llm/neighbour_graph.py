"""Approximate nearest neighbours on a graph built by NN-descent.

Each vector starts with neighbours met by chance. In every round the neighbours of a vector, and
the vectors that count it as one, are compared with each other: neighbours of neighbours are
likely neighbours. A search starts at the query's own place in the graph and follows the links of
the nearest vectors found so far, until all of them have been followed. Vectors that are equal
share one place, and all of them are found through it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.store import stored

DEGREE = 24  # neighbours kept for each vector
GROUP = 48  # vectors compared with each other at once; larger groups are split by hash
SETTLED = 0.02  # share of new links at which the graph is done
WIDTH = 160  # nearest vectors that a search keeps and follows

PAIRS = "node bigint, to bigint, distance float"


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` without rows that are NULL, zero or hold NULL or non-finite numbers."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.select("vec_id", "embedding").where(
        "vec_id is not null and embedding is not null").where(finite & F.exists("embedding", lambda x: x != 0))


def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distances within each group, for pairs with a new member, that beat what a node has."""
    for whole in batches:
        for at in range(0, whole.num_rows, 256):
            group = whole.column("members").slice(at, 256)
            member = group.flatten()
            size = np.diff(group.offsets.to_numpy())
            if not len(member):
                continue
            ids = member.field("node").to_numpy()
            vectors = member.field("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(len(ids), -1)
            place = np.arange(len(ids)) - np.repeat(np.cumsum(size) - size, size)
            row = np.repeat(np.arange(len(size)), size)
            room = int(size.max())
            padded = np.zeros((len(size), room, vectors.shape[1]), np.float32)
            padded[row, place] = vectors
            name, worst, new = (np.full((len(size), room), x) for x in (np.int64(-1), np.float32(-1), False))
            name[row, place], worst[row, place] = ids, member.field("worst").to_numpy()
            new[row, place] = member.field("new").to_numpy(zero_copy_only=False)
            norm = (padded * padded).sum(2)
            square = norm[:, :, None] + norm[:, None] - 2 * padded @ padded.transpose(0, 2, 1)
            distance = np.sqrt(np.maximum(square, 0))
            good = (distance < worst[:, :, None]) & (new[:, :, None] | new[:, None]) & (name[:, None] >= 0) & (name[:, :, None] != name[:, None])
            g, a, b = np.nonzero(good)
            yield pa.RecordBatch.from_arrays([pa.array(name[g, a]), pa.array(name[g, b]), pa.array(distance[g, a, b])], ["node", "to", "distance"])


def nearest(pairs: DataFrame, keep: int, by: str = "node") -> DataFrame:
    """The ``keep`` nearest rows of each node; ties go to the smaller id."""
    order = Window.partitionBy(by).orderBy("distance", "to")
    return pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep).drop("place")


def compared(groups: DataFrame, nodes: DataFrame, worst: DataFrame) -> DataFrame:
    """Better pairs from ``group, node, new`` rows; ``worst`` is the distance a node must beat."""
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    rows = (groups.join(sizes, "group").join(nodes, "node").join(worst, "node", "left")
            .select("group", F.pmod(F.xxhash64("node", "group"), "parts").alias("part"),
                    F.struct("node", "embedding", "new", F.coalesce("worst", F.lit(1e30)).cast("float").alias("worst")).alias("member")))
    return rows.groupBy("group", "part").agg(F.collect_list("member").alias("members")).select("members").mapInArrow(compare_groups, PAIRS)


def build_graph(nodes: DataFrame, degree: int = DEGREE) -> DataFrame:
    """``node, to, distance``: about ``degree`` near neighbours of each of the ``node, embedding``.

    Links are only replaced by shorter ones, so the rounds come to an end.
    """
    total = nodes.count()
    chance = [nodes.select((F.pmod(F.xxhash64("node", F.lit(k)), F.lit(max(1, total // 32))) * 2 + k).alias("group"), "node", F.lit(True).alias("new")) for k in (0, 1)]
    none = nodes.sparkSession.createDataFrame([], "node bigint, worst float")
    pairs = compared(chance[0].union(chance[1]), nodes, none).dropDuplicates(["node", "to"])
    graph = stored(nearest(pairs, degree).withColumn("new", F.lit(True)), "graph")
    while True:
        worst = graph.groupBy("node").agg(F.when(F.count("*") >= degree, F.max("distance")).alias("worst"))
        groups = (graph.select(F.col("node").alias("group"), F.col("to").alias("node"), "new")
                  .union(graph.select(F.col("to").alias("group"), "node", "new"))
                  .groupBy("group", "node").agg(F.max("new").alias("new")))
        found = compared(groups, nodes, worst).withColumn("new", F.lit(True))
        # a link that was known before isn't new
        merged = graph.withColumn("new", F.lit(False)).unionByName(found).groupBy("node", "to").agg(F.min("distance").alias("distance"), F.min("new").alias("new"))
        graph = stored(nearest(merged, degree), "graph")
        fresh, links = graph.agg(F.count_if("new"), F.count("*")).first()
        if fresh <= SETTLED * links:
            break
    return graph.drop("new")


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Euclidean distances in double precision."""
    for batch in batches:
        if batch.num_rows:
            a, b = (batch.column(c).flatten().to_numpy().astype(float).reshape(batch.num_rows, -1) for c in ("embedding", "target"))
            yield pa.RecordBatch.from_arrays([batch.column("query"), batch.column("to"), pa.array(np.sqrt(((a - b) ** 2).sum(1)))], ["query", "to", "distance"])


def search(queries: DataFrame, graph: DataFrame, nodes: DataFrame, width: int = WIDTH) -> DataFrame:
    """``query, to, distance``: up to ``width`` near nodes for each node in ``queries`` (``query``).

    A search ends when every node it keeps has been followed.
    """
    back = nearest(graph.select(F.col("to").alias("node"), F.col("node").alias("to"), "distance"), DEGREE)
    links = stored(graph.union(back).select("node", "to").distinct(), "graph-links")
    targets = stored(queries.join(nodes, F.col("query") == F.col("node")).select("query", F.col("embedding").alias("target")), "query-vectors")
    pool = stored(targets.select("query", F.col("query").alias("to"), F.lit(0.0).alias("distance"), F.lit(False).alias("followed")), "search")
    while True:
        front = pool.where("not followed").select("query", F.col("to").alias("node"))
        met = front.join(links, "node").select("query", "to").distinct().join(pool.select("query", "to"), ["query", "to"], "left_anti")
        reached = (met.join(nodes, F.col("to") == F.col("node")).join(targets, "query").select("query", "to", "embedding", "target")
                   .mapInArrow(measure, "query bigint, to bigint, distance double"))
        merged = pool.withColumn("followed", F.lit(True)).unionByName(reached.withColumn("followed", F.lit(False)))
        pool = stored(nearest(merged, width, "query"), "search")
        if not pool.where("not followed").take(1):
            break
    return pool.drop("followed")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other vectors found for each query.

    ``queries`` holds ids (``vec_id``) of rows of ``vectors`` (``vec_id, embedding``, all of one
    length), which are searched whole. Ties go to the smaller id. Unusable vectors, as defined by
    ``usable``, are neither found nor searched for.
    """
    rows = usable(vectors)
    nodes = stored(rows.groupBy("embedding").agg(F.min("vec_id").alias("node")), "distinct-vectors")
    same = stored(rows.join(nodes, "embedding").select("node", "vec_id").distinct(), "equal-vectors")
    asked = same.join(queries.select("vec_id").distinct(), "vec_id").select("node", F.col("vec_id").alias("query_id"))
    found = search(asked.select(F.col("node").alias("query")).distinct(), build_graph(nodes), nodes)
    # of equal vectors no more than k besides the query itself can be among its nearest
    copies = same.withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))).where(F.col("place") <= k + 1)
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    hits = found.join(copies.select(F.col("node").alias("to"), "vec_id"), "to").join(asked, F.col("query") == F.col("node")).where("vec_id <> query_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("distance").alias("score")))


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, searched among all embeddings."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
