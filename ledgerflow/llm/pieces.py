"""SentencePiece encoding that keeps, for every piece, the bytes of the text it came from.

Texts are normalised here: the model's character map is searched for the longest prefix at each
position, and every normalised byte remembers its source byte. Normalised texts are cut into
chunks that no piece can cross, the white space before a word and the word. Many texts are cut at
once, and the model segments each distinct chunk among them once. No Python code runs for a chunk:
the distinct ones are passed to the model joined, and their pieces are put in text order as arrays.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.text import slices, utf8

MODEL = "piece_bpe_32k.model"
MARK = "▁"  # stands for a space in pieces
SLICE_BYTES = 1 << 20  # text bytes that are encoded at once; temporary arrays take about 50 times as much
JOINED = 64  # chunks that the model segments in one go; its time for a text grows faster than the text


class Pieces(NamedTuple):
    """Pieces of many texts in order: ids, the source bytes of each, and where each text's pieces start."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray


class CharacterMap:
    """The model's compiled character map: a double-array trie, then the replacement strings."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.strings = compiled[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest mapped prefix of ``data[at:]`` and what replaces it."""
        units, found = self.units, None
        node = self.child(units[0])
        for end in range(at, len(data)):
            node ^= data[end]
            unit = units[node]
            if unit & 0x800000FF != data[end]:
                break
            node ^= self.child(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        start = found[1]
        return found[0], self.strings[start:self.strings.index(b"\0", start)]

    @staticmethod
    def child(unit: int) -> int:
        return (unit >> 10) << ((unit & 1 << 9) >> 6)


class PieceEncoder:
    """Encodes and decodes texts as the sentencepiece library does, with begin and end ids."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        if not rules.escape_whitespaces or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that keep plain spaces or mark the ends of words are not supported")
        if not spec.trainer_spec.byte_fallback:
            raise ValueError("models without pieces for single bytes are not supported")
        if spec.denormalizer_spec.precompiled_charsmap:
            raise ValueError("models that change decoded texts are not supported")
        # texts arrive normalised, so the processor must leave them alone
        rules.Clear()
        rules.name, rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces = "identity", False, False, False
        self.model = SentencePieceProcessor(model_proto=spec.SerializeToString())
        # a chunk ends where a mark follows another character, if no piece goes on there
        self.crossed = any(re.search(f"[^{MARK}]{MARK}", p.piece) for p in spec.pieces)
        self.lengths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in spec.pieces], np.int64)
        self.begin, self.end = spec.trainer_spec.bos_id, spec.trainer_spec.eos_id
        special = {spec.trainer_spec.unk_id: spec.trainer_spec.unk_surface.encode()} | {i: b"" for i, p in enumerate(spec.pieces) if p.type == p.CONTROL}
        surfaces = [special[i] if i in special else bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.replace(MARK, " ").encode()
                    for i, p in enumerate(spec.pieces)]
        self.surfaces = pa.array(surfaces, pa.large_binary())

    def normalised(self, text: str) -> tuple[str, np.ndarray | None]:
        """The text as the model sees it; with a character map, also the source of each byte."""
        source = None
        if self.map:
            data, out, source, at = text.encode(), bytearray(), [], 0
            while at < len(data):
                size, new = self.map.longest(data, at) or (0, b"")
                if not size:
                    lead = data[at]
                    size = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                    new = data[at:at + size]
                    source += range(at, at + size)
                else:
                    source += [at] * len(new)
                out += new
                at += size
            source, text = np.array([*source, len(data)], np.int64), out.decode()
            if self.squeeze:
                # runs of spaces become one, and none stays at either end
                kept = re.compile(" (?! )|[^ ]+")
                first, last = len(text) - len(text.lstrip(" ")), len(text.rstrip(" "))
                parts = [m.span() for m in kept.finditer(text, first, last)] if first < last else []
                bytes_at = np.cumsum([0, *map(len, map(str.encode, text))])
                picked = [np.arange(bytes_at[a], bytes_at[b]) for a, b in parts]
                source = source[np.concatenate([*picked, [bytes_at[last] if parts else 0]]).astype(np.int64)]
                text = "".join(text[a:b] for a, b in parts)
        elif self.squeeze:
            raise ValueError("models that squeeze spaces need a character map")
        return text, source

    def segment(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of distinct chunks, the source bytes that each piece takes, and the number of each chunk's pieces."""
        marked = pc.replace_substring(chunks, " ", MARK)
        # joined chunks are segmented as if alone where exactly the second one's mark lies between them
        apart = np.arange(len(chunks)) % (1 if self.crossed else JOINED) == 0
        apart |= ~pc.starts_with(marked, MARK).to_numpy(zero_copy_only=False)
        apart[1:] |= pc.ends_with(marked, MARK).to_numpy(zero_copy_only=False)[:-1]
        data, at = utf8(marked)
        edges = np.append(at[:-1][apart], len(data)).tolist()
        whole = data.tobytes()
        found = self.model.encode([whole[a:b] for a, b in zip(edges, edges[1:])], num_threads=1) if len(chunks) else []
        ids = np.frombuffer(b"".join(array("i", x).tobytes() for x in found), np.int32)
        until = np.append(0, np.cumsum(self.lengths[ids]))
        # a space takes one byte of the text but three of the marked text
        plain, _ = utf8(chunks)
        place = np.append(np.repeat(np.arange(len(plain)), np.where(plain == 32, 3, 1)), len(plain))
        return ids, np.diff(place[until]), np.diff(np.searchsorted(until, at))

    def chunk_starts(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where chunks start in the joined texts: at each text and where a space or mark follows another character."""
        first = np.zeros(len(data), bool)
        if not self.crossed:
            space = data == 32
            mark = np.zeros(len(data) + 3, bool)
            mark[:-5] = (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81) if len(data) > 2 else False
            first = space | mark[:-3]
            first[1:] &= ~space[:-1]
            first[3:] &= ~mark[:-6]
        first[at[:-1][at[1:] > at[:-1]]] = True
        return np.flatnonzero(first)

    def encode_texts(self, column: pa.Array) -> Pieces:
        """Pieces of all texts, with begin and end ids, which are empty."""
        whole = [t or "" for t in column.to_pylist()] if self.map else []
        normal = [self.normalised(t) for t in whole]
        data, at = utf8(pa.array([t for t, _ in normal], pa.large_string()) if self.map else column)
        if self.prefix:
            filled = at[1:] > at[:-1]
            data = np.insert(data, at[:-1][filled], 32)
            at = at + np.concatenate([[0], np.cumsum(filled)])
        cuts = self.chunk_starts(data, at)
        chunks = pa.LargeStringArray.from_buffers(len(cuts), pa.py_buffer(np.append(cuts, len(data)).astype(np.int64)), pa.py_buffer(data))
        chunks = chunks.dictionary_encode()
        ids, widths, sizes = self.segment(chunks.dictionary)

        # the pieces of the distinct chunks in the order of the texts
        order = chunks.indices.to_numpy()
        until = np.append(0, np.cumsum(sizes[order]))
        picked = np.arange(until[-1]) + np.repeat((np.cumsum(sizes) - sizes)[order] - until[:-1], sizes[order])
        texts = until[np.searchsorted(cuts, at)]
        edges = np.column_stack([texts[:-1], texts[1:]]).ravel()
        ids = np.insert(ids[picked], edges, np.tile([self.begin, self.end], len(column)))
        widths = np.insert(widths[picked], edges, 0)
        texts = texts + 2 * np.arange(len(texts))
        ends = np.cumsum(widths)
        base = np.repeat(at[:-1] + self.prefix, np.diff(texts))
        starts, ends = np.maximum(ends - widths - base, 0), np.maximum(ends - base, 0)
        for text, (_, source), a, b in zip(whole, normal, texts, texts[1:]):
            for places in (starts, ends):
                places[a + 1:b - 1] = source[places[a + 1:b - 1]]
                places[b - 1] = len(text.encode())
        return Pieces(ids, starts.astype(np.int32), ends.astype(np.int32), texts)

    def decode_texts(self, ids: np.ndarray, texts: np.ndarray) -> Iterator[str]:
        """The text that each text's piece ids stand for, without the space that the model puts first."""
        _, at, data = self.surfaces.take(pa.array(ids)).buffers()
        at, data = np.frombuffer(at, np.int64, len(ids) + 1), memoryview(data)
        for a, b in zip(at[texts], at[texts[1:]]):
            text = str(data[a:b], "utf-8", "replace")
            yield text[1:] if self.prefix and text[:1] == " " else text

    def encode(self, text: str) -> bytes:
        """Piece ids of one text as little-endian unsigned 32-bit integers."""
        return self.encode_texts(pa.array([text])).ids.astype("<u4").tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text that the piece ids of one text stand for."""
        return next(self.decode_texts(ids, np.array([0, len(ids)])))


@lru_cache(2)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder for each worker process and model."""
    return PieceEncoder(model)


def read_model(folder: str | None = None, name: str = MODEL) -> bytes:
    """The model file, half a megabyte, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_batches(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    coder = encoder(model)
    for batch in slices(batches, "text", SLICE_BYTES):
        found = coder.encode_texts(batch.column("text"))
        lists = [pa.ListArray.from_arrays(pa.array(found.texts, pa.int32()), pa.array(x)) for x in found[:3]]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *lists], ["doc_id", "ids", "starts", "ends"])


def encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, starts, ends``: the piece ids of each text and the bytes each came from.

    A NULL or empty text gives the begin and end ids alone. Extra columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(encode_batches, model=model), f"doc_id {kind}, ids array<int>, starts array<int>, ends array<int>")


def digest_batches(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    coder = encoder(model)
    digest = lambda *parts: hashlib.sha256(b"".join(parts)).hexdigest()
    for batch in slices(batches, "text", SLICE_BYTES):
        found = coder.encode_texts(batch.column("text"))
        ids, starts, ends = (x.astype("<u4", copy=False) for x in found[:3])
        spans = list(zip(found.texts, found.texts[1:]))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"),
            pa.array(np.diff(found.texts), pa.int64()),
            pa.array([digest(ids[a:b]) for a, b in spans], pa.string()),
            pa.array([digest(text.encode()) for text in coder.decode_texts(found.ids, found.texts)], pa.string()),
            pa.array([digest(starts[a:b], ends[a:b]) for a, b in spans], pa.string()),
        ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "spans_sha256"])


def encoding_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Length and fingerprint of every document's piece ids, of the text they decode to and of their source bytes.

    Two runs, or two versions of a tokenizer, agree on a document when the fingerprints do.
    """
    return spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").mapInArrow(
        partial(digest_batches, model=read_model()),
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, spans_sha256 string")
