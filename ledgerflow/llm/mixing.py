"""Mix sources to target weights by repeating and thinning their documents.

Each source gets a target number of words and with it a repetition rate, target over size. A
document is emitted floor(rate) times, plus once more with a probability equal to the fraction.
That draw is a hash of the seed and the document's id, or its text where it has no id, so a rerun
makes the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.columns import uniform, word_count
from ledgerflow.llm.store import stored
from ledgerflow.operators.joins import sized_broadcast

# Words of the mix as a share of all words, and how often a source may be repeated at most.
SHARE = 1.5
MAX_RATE = 2.0
SEED = 20_240_229
CYCLE = (5.0, 2.0, 1.0)


def source_sizes(sized: DataFrame) -> DataFrame:
    """``source, source_size`` from rows with ``source`` and ``size``; NULL is a source as well."""
    return sized.groupBy("source").agg(F.sum("size").alias("source_size"))


def cycled_weights(sizes: DataFrame, cycle: tuple[float, ...] = CYCLE) -> DataFrame:
    """Adds ``weight``: the cycle's values in turn over the sources in code point order, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.array(*map(F.lit, cycle))[(place % len(cycle)).cast("int")])


def source_targets(sizes: DataFrame, share: float = SHARE, max_rate: float = MAX_RATE) -> DataFrame:
    """Adds ``target`` and ``rate`` to ``source, source_size, weight``, one row for each source.

    The targets split ``share`` times all words by weight. None exceeds ``max_rate`` times its
    source's size; what is cut off goes to the other sources by weight. All targets are then
    min(limit, level * weight) for one common level. A source is at its limit when the level that
    would just fill it needs no more words than there are, which running sums over the sources,
    ordered by that level, decide in one pass. Empty sources have target and rate 0.
    """
    limit = F.col("source_size") * F.lit(max_rate)
    every = Window.partitionBy()
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    filled = F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, 0))
    open_weight = F.sum("weight").over(every) - F.sum("weight").over(order.rowsBetween(Window.unboundedPreceding, 0))
    levels = (sizes.withColumn("limit", limit).withColumn("fills_at", F.col("limit") / F.col("weight"))
              .withColumn("budget", F.sum("source_size").over(every) * F.lit(share))
              .withColumn("full", filled + F.col("fills_at") * open_weight <= F.col("budget")))
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(every)
    level = left / F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", level * F.col("weight")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (levels.withColumn("target", target).withColumn("rate", rate)
            .select("source", "source_size", "weight", "target", "rate"))


def copies(rate: Column, *keys: Column, seed: int = SEED) -> Column:
    """How often the mix takes a document: floor(rate), and once more with the fraction's odds."""
    return (F.floor(rate) + F.when(uniform(seed, *keys) < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def with_copies(docs: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` with the number of ``copies`` to take of each row, and its source's size and target.

    ``docs`` needs ``doc_id``, ``source`` and ``text_hash``; other columns stay, but those named like
    a result are replaced. Rows that share an id are drawn alike, as are equal texts without an id.
    """
    docs = docs.drop("copies", "source_size", "target")
    rates = targets.select(F.col("source").alias("__source"), "source_size", "target", "rate")
    joined = docs.withColumnRenamed("rate", "__rate") if "rate" in docs.columns else docs
    joined = joined.join(sized_broadcast(rates), joined["source"].eqNullSafe(rates["__source"]), "left")
    # a NULL key leaves the hash as it is
    keys = F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text_hash"))
    joined = joined.withColumn("copies", copies(F.col("rate"), *keys, seed=seed)).drop("__source", "rate")
    return joined.withColumnRenamed("__rate", "rate")


def mixed(docs: DataFrame, share: float = SHARE, max_rate: float = MAX_RATE,
          cycle: tuple[float, ...] = CYCLE, seed: int = SEED) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, in the columns of ``docs``.

    A NULL text has no words; a source without words is left out, as its target is 0.
    """
    sizes = source_sizes(docs.select("source", word_count(F.col("text")).alias("size")))
    targets = stored(source_targets(cycled_weights(sizes, cycle), share, max_rate), "source-targets")
    taken = with_copies(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), F.struct(*docs.columns).alias("row")), targets, seed)
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def mixing_report(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, its size in words and the words that the mix takes of it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    sized = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size")), "document-sizes")
    targets = stored(source_targets(cycled_weights(source_sizes(sized))), "source-targets")
    taken = F.col("size") * F.col("copies")
    return with_copies(sized, targets).select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))
