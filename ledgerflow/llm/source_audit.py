"""Show how the wording of each source differs from other sources and from its language as a whole.

Each source gets a smoothed rate for every term that its language uses in enough documents, in
parts per billion. The distance of two rates is the square of their difference over their sum.
Rates depend on counts alone, so a source's terms are grouped by their counts in the source and in
the language: the distance is worked out once for each such cell, and the terms of a cell are only
looked at if the cell is among the highest. All arithmetic is on whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.columns import fold_case
from ledgerflow.llm.store import stored

MIN_DOCS = 10
TOP_TERMS = 10
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"  # ASCII characters other than letters
GROUP = ["lang", "source"]


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences in the source and documents that have the term.

    The sorted terms of a document are paired with the one before, so a document counts once for
    each term without being grouped by itself.
    """
    terms = F.sort_array(F.array_remove(F.split(fold_case(F.col("text")), BETWEEN_TERMS), ""))
    pairs = docs.select(*GROUP, terms.alias("terms")).select(
        *GROUP, F.explode(F.arrays_zip(F.col("terms").alias("term"), F.concat(F.array(F.lit("")), "terms").alias("before"))).alias("pair"))
    found = pairs.select(*GROUP, "pair.term", (F.col("pair.term") != F.col("pair.before")).cast("long").alias("new")).where("term is not null")
    return found.groupBy(*GROUP, "term").agg(F.count("*").alias("n"), F.sum("new").alias("docs"))


def kept_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Counts of the terms in at least ``min_docs`` documents of the language: ``lang, source, term,
    n, lang_n``. One row of each term has ``leads`` set, to count terms by."""
    term = Window.partitionBy("lang", "term")
    counts = term_counts(docs).select(*GROUP, "term", "n", F.sum("docs").over(term).alias("docs"), F.sum("n").over(term).alias("lang_n"),
                                      (F.min("source").over(term) == F.col("source")).cast("long").alias("leads"))
    return counts.where(F.col("docs") >= min_docs).drop("docs")


def rate(n: str, size: str, terms: str) -> Column:
    """Smoothed occurrences in a billion; decimals, as a billion times a count can exceed 64 bits."""
    return F.expr(f"1 + (1000000000 * cast({n} + 2 as decimal(20, 0))) div cast(greatest({size} + 2 * {terms}, 1) as decimal(20, 0))")


def distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def distinctive_terms(kept: DataFrame, sizes: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms that each source uses more than its language, by distance, then in UTF-8 order."""
    cells = kept.groupBy(*GROUP, "n", "lang_n").agg(F.count("*").alias("terms")).join(sizes, GROUP)
    cells = cells.withColumn("p", rate("n", "size", "kept")).withColumn("q", rate("lang_n", "lang_size", "kept"))
    cells = cells.where("p > q").select(*GROUP, "n", "lang_n", "terms", distance("p", "q").alias("value"))
    highest = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    above = F.sum("terms").over(highest.rangeBetween(Window.unboundedPreceding, -1))
    # each distinct value has a term at least, so no cell below the first ``top`` values can matter
    cells = (cells.withColumn("place", F.dense_rank().over(highest)).where(F.col("place") <= top)
             .withColumn("above", F.coalesce(above, F.lit(0))).where(F.col("above") < top))
    found = kept.join(cells.select(*GROUP, "n", "lang_n", "value"), [*GROUP, "n", "lang_n"])
    return ranked(found.select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), "value")).where(F.col("rank") <= top)


def source_distances(kept: DataFrame, sizes: DataFrame) -> DataFrame:
    """The distance of each source to each other one of its language, added up over all kept terms.

    Only terms that both sources use are joined. What the others add follows from the number of
    terms for each count, as the other source's rate is the same for all terms it lacks.
    """
    ours = sizes.select(*GROUP, "size", "kept", "used", rate("0", "size", "kept").alias("none"))
    theirs = ours.select("lang", *[F.col(c).alias(f"other_{c}") for c in ("source", "size", "used", "none")])
    pairs = ours.join(theirs, "lang").where("source <> other_source")
    counts = kept.join(sizes.select(*GROUP, "size", "kept"), GROUP).withColumn("p", rate("n", "size", "kept"))
    zero = ours.select(*GROUP, "none")
    mine = counts.select(*GROUP, "term", "p").join(zero, GROUP)
    other = mine.select("lang", "term", *[F.col(c).alias(f"other_{c}") for c in ("source", "p", "none")])
    shared = (mine.join(other, ["lang", "term"]).where("source < other_source")
              .select(*GROUP, "other_source", (distance("p", "other_p") - distance("p", "other_none") - distance("none", "other_p")
                                               + distance("none", "other_none")).alias("more"))
              .groupBy(*GROUP, "other_source").agg(F.sum("more").alias("more")))
    shared = shared.union(shared.select("lang", "other_source", "source", "more"))
    alone = (counts.groupBy(*GROUP, "p").agg(F.count("*").alias("terms"))
             .join(pairs.select(*GROUP, "other_source", "other_none"), GROUP)
             .groupBy(*GROUP, "other_source").agg(F.sum(F.col("terms") * distance("p", "other_none")).alias("more")))
    alone = alone.union(alone.select("lang", "other_source", "source", "more"))
    more = shared.union(alone).groupBy(*GROUP, "other_source").agg(F.sum("more").alias("more"))
    rest = (F.col("kept") - F.col("used") - F.col("other_used")) * distance("none", "other_none")
    value = F.when(F.col("kept") > 0, F.coalesce("more", F.lit(0)) + rest).otherwise(0)
    return ranked(pairs.join(more, [*GROUP, "other_source"], "left")
                  .select(*GROUP, F.lit("pair").alias("part"), F.col("other_source").alias("item"), value.alias("value")))


def ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def audit(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: part ``pair`` ranks the other sources of the
    language by distance, part ``term`` the source's most distinctive terms.

    NULL texts, languages and sources count as empty ones; repeated rows count each time. Sources
    without terms have pairs too. A language without kept terms has distances of 0. No rows give none.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")])
    kept = stored(kept_terms(docs, min_docs), "kept-terms")
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_size"), F.sum("leads").alias("kept"))
    used = kept.groupBy(*GROUP).agg(F.sum("n").alias("size"), F.count("*").alias("used"))
    sizes = docs.select(*GROUP).distinct().join(used, GROUP, "left").join(langs, "lang", "left").na.fill(0)
    sizes = stored(sizes, "source-sizes")
    return source_distances(kept, sizes).union(distinctive_terms(kept, sizes, top))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """Where the sources of the documents differ in wording, from each other and from their language."""
    return audit(spark.read.parquet(f"{tables}/documents.parquet"))
