"""Drop the lines that a site repeats on many of its pages, such as menus and footers.

For each site, the different pages that hold a line are counted and divided by the site's pages.
Lines surely above a ratio are boilerplate there; the same line may be content elsewhere. Copies and near
copies of a page don't make its text boilerplate. A site's list of such lines is at most its mean
number of lines a page over the ratio, however many pages it has. Only those lists travel to the
pages, whose text is never shuffled while there are few sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.columns import WORD
from ledgerflow.llm.store import stored
from ledgerflow.operators.joins import sized_broadcast

RATIO = 0.05  # share of a site's pages from which a line is boilerplate
SURENESS = 3.0  # standard errors by which a line must exceed the ratio, so that chance repeats stay

# What to do with markup, in this order, to get the lines that a reader sees.
MARKUP = [
    (r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", ""),
    (r"(?i)<(?:br|/?(?:p|div|li|ul|ol|h[1-6]|tr|table|title|nav|header|footer|article|section|body|head))\b[^>]*>", "\n"),
    (r"<[^>]*>", ""),
]
ENTITIES = {"&nbsp;": " ", "&middot;": "·", "&copy;": "©", "&quot;": '"', "&#39;": "'", "&lt;": "<", "&gt;": ">", "&amp;": "&"}


def page_text(html: Column) -> Column:
    """The visible text of a page, a line for each block, without blank lines; NULL stays NULL."""
    for pattern, new in MARKUP:
        html = F.regexp_replace(html, pattern, new)
    for name, character in ENTITIES.items():
        html = F.replace(html, F.lit(name), F.lit(character))
    return F.array_join(F.filter(F.split(html, "\n"), lambda x: x.rlike(WORD)), "\n")


def site_of(url: Column) -> Column:
    """The host of an address in lower case, or NULL where there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def page_sketches(pages: DataFrame) -> DataFrame:
    """``site, lines``: hash and length of each line that has a word, once for each different text of a site."""
    worded = F.array_distinct(F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)))
    lines = F.transform(worded, lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("size")))
    return (pages.where("text is not null").select("site", F.xxhash64("text").alias("page"), lines.alias("lines"))
            .dropDuplicates(["site", "page"]).drop("page"))


def surely(held: Column, pages: Column, errors: float) -> Column:
    """The lower end of Wilson's interval for the share ``held / pages``.

    It is close to the share on large sites. On small ones a line must be on most pages to count.
    """
    share, z = held / pages, errors * errors
    return (share + z / (2 * pages) - errors * F.sqrt((share * (1 - share) + z / (4 * pages)) / pages)) / (1 + z / pages)


def line_lists(lines: DataFrame, totals: DataFrame, ratio: float, errors: float) -> DataFrame:
    """``of, common``: for each site the ``line`` hashes on surely more than ``ratio`` of its pages.

    A line on a single page is never repeated, whatever the size of the site.
    """
    counts = lines.groupBy("site", "line").agg(F.count("*").alias("held")).where("held > 1")
    held = counts.join(sized_broadcast(totals), F.col("site").eqNullSafe(F.col("of")))
    return held.where(surely(F.col("held"), F.col("pages"), errors) > ratio).groupBy("of").agg(F.collect_list("line").alias("common"))


def boilerplate(pages: DataFrame, ratio: float = RATIO, errors: float = SURENESS) -> DataFrame:
    """``of, common``: hashes of the lines that site ``of`` repeats on enough of its pages.

    Copies of a page count once. Near copies share most of their text, which is no boilerplate
    for that, so only pages with at least half of their text to themselves speak for a line.
    """
    sketches = stored(page_sketches(pages), "page-lines")
    totals = stored(sketches.groupBy(F.col("site").alias("of")).agg(F.count("*").alias("pages")), "site-pages")
    repeated = stored(line_lists(sketches.select("site", F.explode("lines.line").alias("line")), totals, ratio, errors), "repeated-lines")
    met = sketches.join(sized_broadcast(repeated), F.col("site").eqNullSafe(F.col("of")))
    shared = F.filter("lines", lambda x: F.array_contains("common", x["line"]))
    length = lambda lines: F.aggregate(lines, F.lit(0).cast("bigint"), lambda n, x: n + x["size"])
    own = met.select("site", shared.alias("shared"), length(F.col("lines")).alias("size")).where(2 * length(F.col("shared")) <= F.col("size"))
    return stored(line_lists(own.select("site", F.explode("shared.line").alias("line")), totals, ratio, errors), "boilerplate")


def without_boilerplate(pages: DataFrame, ratio: float = RATIO, errors: float = SURENESS) -> DataFrame:
    """``pages`` with the boilerplate lines taken out of ``text``, and ``n_removed``, their number.

    ``pages`` needs ``site`` and ``text``; other columns stay, but an earlier ``n_removed`` is
    replaced. Lines are compared whole, and lines without a word are never counted or removed.
    Pages without a site count as one site. A NULL text stays NULL.
    """
    lists = boilerplate(pages.select("site", "text"), ratio, errors).select(F.col("of").alias("__site"), F.col("common").alias("__lines"))
    joined = pages.drop("n_removed").join(sized_broadcast(lists), pages["site"].eqNullSafe(lists["__site"]), "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("__lines", F.xxhash64(x)) | ~x.rlike(WORD))
    found = F.col("__lines").isNotNull() & F.col("text").isNotNull()
    return (joined.withColumn("__kept", F.when(found, kept))
            .withColumn("n_removed", F.when(found, F.size(lines) - F.size("__kept")).otherwise(0))
            .withColumn("text", F.when(found, F.array_join("__kept", "\n")).otherwise(F.col("text")))
            .drop("__site", "__lines", "__kept"))


def without_source_lines(docs: DataFrame) -> DataFrame:
    """``docs`` in its own columns, with the lines that a ``source`` repeats taken out of ``text``.

    ``n_chars``, where there is one, follows the new text.
    """
    rest = F.struct(*[F.col(c) for c in docs.columns if c != "text"])
    clean = without_boilerplate(docs.select(F.col("source").alias("site"), "text", rest.alias("rest")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[new.get(c, F.col("rest").getField(c)).alias(c) for c in docs.columns])


def page_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The visible text of every web page without its site's boilerplate."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    # the text is read twice, and taking it out of the markup costs more than keeping it
    return without_boilerplate(stored(pages.select("page_id", site_of(F.col("url")).alias("site"), page_text(F.col("html")).alias("text")), "page-text"))
