"""Group the spelling variants of a vocabulary: words one letter apart, one far more frequent.

The vocabulary is indexed by position: for each position and letter, a set of bits marks the words
that have the letter there. A word is looked up letter by letter. One set of bits tracks the words
that agree so far, others those with exactly one letter replaced, or with one letter more, for which
the next position is read. Each step handles 64 words at a time.

Of two words that are one letter apart, the shorter has its first or its last half in common with
the other. So the vocabulary is cut into slices of words that share a half, each with an index of
its own, and the work grows with the words instead of their square. A half that very many words
share is cut again, and its parts meet in pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.columns import fold_case
from ledgerflow.llm.store import stored

MIN_LETTERS = 7
MIN_COUNT = 2
RATIO = 10  # a word's form is at least so many times as frequent
SLICE_WORDS = 32_768  # about so many rows in one task's group
PART_WORDS = 50_000  # a half that more words share is cut into parts of this size
LOOKUPS = 1024  # words looked up at once

LETTERS = r"[A-Za-zÀ-ÿ]"  # each is one byte in Latin-1, in code-point order
FOUND = "word binary, n_near long, near_n long, near binary"


def letter_runs(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``doc_id, word`` for every run of at least ``min_letters`` letters, A-Z in lower case.

    NULL and empty texts have none; repeated rows count as often as they occur.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", fold_case(F.col("word")))


def vocabulary(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for each word of ``words`` that is long and frequent enough."""
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= min_count)


def halves(words: DataFrame) -> DataFrame:
    """Each word with the halves that it may share with a word as long, or one letter longer or shorter.

    ``size`` is the length of the shorter word of such a pair; a word of ``size`` letters also
    looks for longer ones there.
    """
    length = F.length("word")

    def both(size: Column) -> list[Column]:
        first = F.floor(size / 2).cast("int")
        return [F.struct(size.alias("size"), F.lit(True).alias("first"), F.substring("word", F.lit(1), first).alias("half")),
                F.struct(size.alias("size"), F.lit(False).alias("first"), F.right("word", size - first).alias("half"))]

    return (words.withColumn("at", F.explode(F.array(*both(length), *both(length - 1)))).where("at.size > 0")
            .select("word", "n", "at.*"))


def slices(words: DataFrame) -> DataFrame:
    """The rows of ``halves`` dealt to groups, so that words sharing a half meet exactly once.

    ``part`` is 0 for ordinary halves. The parts of a frequent half meet in pairs: ``side`` then
    says to which of the two a word belongs, and only words of different sides are compared.
    """
    rows = halves(words)
    key = ["size", "first", "half"]
    often = rows.groupBy(*key).count().where(F.col("count") > PART_WORDS)
    often = often.select(*key, F.ceil(F.col("count") / PART_WORDS).cast("int").alias("parts"))
    rows = rows.join(often, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    part = F.when(F.col("parts") > 1, F.xxhash64(*key, F.least("own", "other"), F.greatest("own", "other"))).otherwise(0)
    count = max(1, 4 * words.count() // SLICE_WORDS)
    return rows.select(F.encode("word", "ISO-8859-1").alias("word"), "n", "size", "first", part.alias("part"),
                       F.signum(F.col("own") - F.col("other")).cast("int").alias("side"),
                       F.pmod(F.xxhash64(*key, part), F.lit(count)).alias("slice"))


def bits(members: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words; the last word is filled up with zeros."""
    packed = np.packbits(members, axis=-1, bitorder="little")
    return np.pad(packed, [(0, 0)] * (members.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def letter_index(column: np.ndarray) -> np.ndarray:
    """For each letter, the words that have it at one position."""
    found = np.unique(column)
    index = np.zeros((256, -(-len(column) // 64)), np.uint64)
    index[found] = bits(found[:, None] == column)
    return index


def near_pairs(letters: np.ndarray, size: int, first: bool, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of ``letters`` that are exactly one letter apart, in both orders.

    The words have ``size`` or ``size + 1`` letters, followed by zeros. With ``first``, only pairs
    that share their first half are returned, else only pairs that don't.
    """
    longer, half = letters[:, size] > 0, size // 2
    short = np.flatnonzero(~longer)
    is_longer, left, right = bits(longer), [], []
    meets = {s: bits(side == -s if s else side == 0) for s in np.unique(side)}
    for rows in np.array_split(short, max(1, -(-len(short) // LOOKUPS))):
        same = np.repeat(bits(np.ones(len(letters), bool))[None], len(rows), 0)
        replaced, added = np.zeros_like(same), np.zeros_like(same)
        begun, here = same, letter_index(letters[:, 0])
        for k in range(size):
            letter, after = letters[rows, k], letter_index(letters[:, k + 1])
            agrees = here[letter]
            added = (added | same) & after[letter]
            replaced = (replaced & agrees) | (same & ~agrees)
            same = same & agrees
            if k + 1 == half:
                begun = same
            here = after
        near = (replaced & ~is_longer) | ((added | same) & is_longer)
        near &= (begun if first else ~begun) & np.stack([meets[s] for s in side[rows]])
        at, word = np.nonzero(near)
        which, bit = np.nonzero(np.unpackbits(near[at, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        left.append(rows[at[which]])
        right.append(word[which] * 64 + bit)
    a, b = np.concatenate(left), np.concatenate(right)
    back = longer[b]  # longer words look nothing up, so their pairs are turned round
    return np.concatenate([a, b[back]]), np.concatenate([b, a[back]])


def letter_matrix(words: pa.Array, width: int) -> np.ndarray:
    size = pc.binary_length(words).to_numpy(zero_copy_only=False)
    letters = np.zeros((len(words), width), np.uint8)
    letters[np.arange(width) < size[:, None]] = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
    return letters


def look_up(table: pa.Table) -> pa.Table:
    """For each word of one group, how many near words the group has, and the most frequent of them."""
    size, first, part = (table[c].to_numpy() for c in ("size", "first", "part"))
    order = np.lexsort((part, first, size))
    new = np.any([np.diff(x[order]) != 0 for x in (size, first.astype(int), part)], axis=0)
    parts = []
    for rows in np.split(order, np.flatnonzero(new) + 1):
        if len(rows) < 2:
            continue
        some = table.take(pa.array(rows)).combine_chunks()
        words, n, length = some["word"].combine_chunks(), some["n"].to_numpy(), int(size[rows[0]])
        if pc.min(pc.binary_length(words)).as_py() > length:
            continue  # nobody looks for the longer words
        a, b = near_pairs(letter_matrix(words, length + 1), length, bool(first[rows[0]]), some["side"].to_numpy())
        rank = np.empty(len(words), np.int64)
        rank[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
        best = np.lexsort((rank[b], -n[b], a))
        word, at, count = np.unique(a[best], return_index=True, return_counts=True)
        near = b[best][at]
        parts.append(pa.table({"word": words.take(pa.array(word)), "n_near": count.astype(np.int64), "near_n": n[near],
                               "near": words.take(pa.array(near))}))
    empty = pa.table({"word": pa.array([], pa.binary()), "n_near": pa.array([], pa.int64()),
                      "near_n": pa.array([], pa.int64()), "near": pa.array([], pa.binary())})
    return pa.concat_tables([empty, *parts])


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, near_n, near`` for each word with a near one: their number, and the most
    frequent of them with its count. Of equally frequent ones the first in code-point order counts."""
    found = slices(words).groupBy("slice").applyInArrow(look_up, FOUND)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select(F.decode("word", "ISO-8859-1").alias("word"), "n_near", (-F.col("best.less")).alias("near_n"),
                    F.decode("best.near", "ISO-8859-1").alias("near")))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for each ``word, form``: the last word reached by going from form to form.

    Every round doubles the steps taken. Each step leads to a word ``RATIO`` times as frequent, so
    there are few rounds.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        if not moved.where("next is not null").limit(1).count():
            return moved.select("word", "root")
        reached = moved.select("word", "root")


def variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Each word of the vocabulary with the more frequent word it may be a misspelling of.

    ``words`` has a row, with a column ``word`` of Latin letters, for each occurrence; NULLs and
    other columns are ignored. Two words are near if one letter is added, removed or replaced.
    ``form`` is the near word with the largest count, if that is at least ``ratio`` times the
    word's own, else NULL; ``root`` is where following forms ends. An empty input gives no rows.
    """
    known = stored(vocabulary(words, min_letters, min_count), "vocabulary")
    joined = known.join(near_words(known), "word", "left")
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"),
                                 F.when(is_form, F.col("near_n")).alias("form_n")), "spelling-forms")
    return (found.join(roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
