"""Count the longest-match pieces of texts without building the pieces.

The vocabulary becomes a trie with failure links. Reading a word one character at a time, the
automaton either goes down the trie or, where no piece goes on, follows the link: it leads to the
node for what is left after the longest pieces are taken off, and carries the number of pieces
taken. Every character is read once, however pieces overlap.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.pieces import MARK, read_model

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
KEPT_WORDS = 1_000_000  # distinct words whose counts a worker remembers; about 120 MB


class PieceCounter:
    """Greedy piece counts of words under a vocabulary whose word starts carry a mark.

    A character that no piece has counts as many tokens as it has UTF-8 bytes.
    """

    def __init__(self, vocabulary: list[str]):
        self.next: list[dict[str, int]] = [{}]
        ends = {0: 0}
        for piece in dict.fromkeys([*vocabulary, *(c for p in vocabulary for c in p)]):
            node = 0
            for c in piece:
                node = self.next[node].setdefault(c, len(self.next))
                if node == len(self.next):
                    self.next.append({})
            ends[node] = 1
        for c in {c for p in vocabulary for c in p} - set(vocabulary):
            ends[self.next[0][c]] = len(c.encode())
        self.fail, self.taken = [0] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for c, node in self.next[parent].items():
                queue.append(node)
                if node in ends:  # a whole piece: take it and start anew
                    self.taken[node] = ends[node]
                    continue
                left, taken = self.fail[parent], self.taken[parent]
                while c not in self.next[left]:
                    taken += self.taken[left]
                    left = self.fail[left]
                self.fail[node], self.taken[node] = self.next[left][c], taken
        self.known: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Pieces of a word, the mark before it included."""
        step, fail, taken = self.next, self.fail, self.taken
        node = total = 0
        for c in MARK + word:
            while c not in step[node]:
                if not node:
                    total += len(c.encode())
                    break
                total += taken[node]
                node = fail[node]
            else:
                node = step[node][c]
        while node:
            total += taken[node]
            node = fail[node]
        return total

    def total(self, words: list[str]) -> int:
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        known = self.known
        for word in set(words).difference(known):
            known[word] = self.count(word)
        return sum(map(known.__getitem__, words))


@lru_cache(2)
def counter(model: bytes) -> PieceCounter:
    """One automaton for each worker process and vocabulary."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    return PieceCounter([p.piece for p in proto.ModelProto.FromString(model).pieces if p.type == p.NORMAL])


def count_batches(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    automaton = counter(model)
    for batch in batches:
        n_words, n_tokens = [], []
        for text in batch.column("text"):
            words = WORDS.findall(text.as_py() or "")
            n_words.append(len(words))
            n_tokens.append(automaton.total(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
            ["doc_id", "n_words", "n_tokens"])


def token_counts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for each row of ``docs``; NULL and empty texts count 0.

    Other columns of ``docs`` are left out. Words that repeat are counted once per worker.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(count_batches, model=model), f"doc_id {kind}, n_words bigint, n_tokens bigint")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Words and longest-match tokens of every document, to size a training run."""
    return token_counts(spark.read.parquet(f"{tables}/documents.parquet"), read_model())
