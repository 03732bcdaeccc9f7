"""Quality rules that judge documents by their own text and by the record of their site.

Every document is measured once. Failures of the rules are added up for each site (the
``source`` column), and the sites' failure rates are shrunk towards the overall rate with a beta
prior fitted to all sites, so that a site of few documents isn't judged by chance. A site whose
rate is far below the overall one may break one rule in a document; elsewhere a document must break
none. A document that breaks no rule is always kept, whatever its site. Only built-in functions are
used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.columns import WORD, word_list
from ledgerflow.llm.store import stored
from ledgerflow.operators.joins import sized_broadcast

MIN_WORDS = 50
MAX_REPEATED = 0.5
SYMBOLS = "#*$%&|<>"
WINDOW = 3

# Rules that a document may break without being rejected outright; each is true when it is broken.
RULES = {
    "many_symbols": "n_symbols > 0.1 * n_words",
    "odd_word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
    "repeats_lines": "n_dup_lines > 0.4 * n_lines",
    "repeats_words": "n_repeat_words > 0.4 * n_words",
}
# Shrunk failure rate, as a share of the overall rate, up to which a site has a good record.
GOOD_SITE = 0.5


def windows(words: Column, window: int = WINDOW) -> Column:
    """The hash and the position of each window of ``window`` words; sorted, equal windows are neighbours."""
    found = F.transform(words, lambda w, i: F.struct(F.xxhash64(w, *[F.get(words, i + k) for k in range(1, window)]).alias("hash"), i.alias("at")))
    return F.slice(found, 1, F.greatest(F.size(words) - window + 1, F.lit(0)))


def repeated_starts(found: Column) -> Column:
    """Positions of the windows that occur more than once, from the sorted windows."""
    later = F.slice(found, 2, F.size(found))
    pairs = F.zip_with(found, later, lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    return F.array_distinct(F.flatten(F.array_compact(pairs)))


def covered(starts: Column, window: int = WINDOW) -> Column:
    """How many words the windows at the sorted ``starts`` cover together."""
    gaps = F.transform(starts, lambda s, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - s, F.lit(window))))
    return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda a, b: a + b)


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id, source, text_hash`` and the figures of the rules; a NULL text has no words.

    The steps are columns of their own, so that each array is made once and outside of lambdas.
    Store the result before filtering it: a filter on a figure would be moved down and make the
    arrays anew inside the lambdas.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    figures = ["doc_id", "source", "text_hash", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    return (docs.select("doc_id", "source", text.alias("text"), word_list(text).alias("words"), lines.alias("lines"))
            .select("doc_id", "source", "words", F.xxhash64("text").alias("text_hash"),
                    F.size("words").cast("long").alias("n_words"),
                    F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    (F.length("text") - F.length(F.regexp_replace("text", f"[{SYMBOLS}]", ""))).cast("long").alias("n_symbols"),
                    F.size("lines").cast("long").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
            .select(*figures, F.sort_array(windows(F.col("words"))).alias("windows"))
            .select(*figures, F.sort_array(repeated_starts(F.col("windows"))).alias("starts"))
            .select(*figures, covered(F.col("starts")).alias("n_repeat_words")))


def site_records(judged: DataFrame) -> DataFrame:
    """``source, n_docs, failure_rate, overall_rate``: the shrunk share of documents that break a rule.

    The beta prior has the mean and, by the method of moments, the spread of the sites' own
    rates. When the sites differ no more than chance explains, all get the overall rate.
    """
    sites = judged.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum((F.col("n_broken") > 0).cast("double")).alias("failed"))
    n, f, k, ff, nn = sites.agg(F.sum("n_docs"), F.sum("failed"), F.count("*"), F.sum(F.col("failed") * F.col("failed") / F.col("n_docs")),
                                F.sum(F.col("n_docs").cast("double") * F.col("n_docs"))).first()
    mean = f / n if n else 0.0
    chance = mean * (1 - mean)
    # variance between sites: the weighted spread of their rates less what chance adds
    between = (ff - n * mean * mean - (k - 1) * chance) / (n - nn / n) if k > 1 else 0.0
    shrunk = F.lit(mean)
    if between > 0:
        strength = max(chance / between - 1, 0.0)
        shrunk = (F.col("failed") + strength * mean) / (F.col("n_docs") + strength)
    return sites.select("source", "n_docs", shrunk.alias("failure_rate"), F.lit(mean).alias("overall_rate"))


def verdicts(docs: DataFrame, rules: dict[str, str] = RULES, good_site: float = GOOD_SITE) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id, source, text``): measures, site record, ``kept``.

    ``base_failed`` documents, too short or mostly repetition, are never kept and count as
    failures of their site. Documents with a NULL source form one site.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    broken = sum((F.expr(rule).cast("int") for rule in rules.values()), failed.cast("int"))
    judged = stored(measures(docs).withColumn("base_failed", failed).withColumn("n_broken", broken), "document-measures")
    sites = site_records(judged).select(F.col("source").alias("site"), "failure_rate", "overall_rate")
    allowed = F.when(F.col("failure_rate") <= good_site * F.col("overall_rate"), 1).otherwise(0)
    return (judged.join(sized_broadcast(sites), judged["source"].eqNullSafe(sites["site"]))
            .withColumn("kept", ~F.col("base_failed") & (F.col("n_broken") <= allowed)).drop("site", "overall_rate"))


def accepted(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, in all their columns."""
    rejected = verdicts(docs).where("not kept").select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    same = docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("__hash"))
    return docs.join(sized_broadcast(rejected), same, "left_anti")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every document."""
    return verdicts(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_broken", "failure_rate")
