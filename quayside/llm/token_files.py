"""Token-ID output: documents as runs of token ids in patched frame-of-reference blocks.

A segment holds the ids of a bounded run of documents. Its payload is a series of
blocks of 128 ids. A block stores its smallest id and the differences to it, packed at
the width, in whole bytes, that fits 90 % of them; the rest are listed as exceptions. The payload begins
with the number of ids and the start of each block, so a reader can decode from any id on.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import new_work_dir

BLOCK = 128
FITTING = 0.9              # share of a block's ids that the packed width must hold
SEGMENT_IDS = 1_000_000    # a segment is closed once it holds so many ids
CACHED_WORDS = 1_000_000   # words that a Python worker keeps, the first it meets
TEXTS_AT_ONCE = 1024
MARK = "\x01"              # between words that are encoded together
SEGMENT_SCHEMA = "part int, segment int, doc_ids array<bigint>, lengths array<int>, payload binary"


def encode_ids(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids; see the module's description."""
    count = len(ids)
    blocks = -(-count // BLOCK)
    table = np.full(blocks * BLOCK, ids[-1] if count else 0, "<u4")  # the last block is filled up with the last id
    table[:count] = ids
    table = table.reshape(blocks, BLOCK)
    base = table.min(axis=1, initial=2 ** 32 - 1)
    rest = table - base[:, None]
    fits = [(rest < 256 ** w).sum(axis=1) >= FITTING * BLOCK for w in range(4)]
    width = np.select(fits, range(4), 4)
    body: list[bytes] = [b""] * blocks
    for w in np.unique(width).tolist():
        rows = np.flatnonzero(width == w)
        packed = rest[rows].view(np.uint8).reshape(len(rows), BLOCK, 4)[:, :, :w].reshape(len(rows), -1)
        for row, data in zip(rows.tolist(), packed):
            body[row] = data.tobytes()
    heads = np.zeros((blocks, 6), np.uint8)
    heads[:, :4], heads[:, 4] = base[:, None].view(np.uint8), width
    outlier = rest >= np.power(256, width, dtype=np.int64)[:, None]
    heads[:, 5] = outlier.sum(axis=1)
    for row in np.flatnonzero(heads[:, 5]).tolist():
        at = np.flatnonzero(outlier[row])
        body[row] += at.astype(np.uint8).tobytes() + rest[row, at].tobytes()
    body = [head.tobytes() + data for head, data in zip(heads, body)]
    starts = np.cumsum([0, *map(len, body)]).astype("<u4")
    return np.uint32(count).tobytes() + starts.tobytes() + b"".join(body)


def decode_ids(payload: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` (not included) of a payload; only their blocks are read."""
    count = int(np.frombuffer(payload, "<u4", 1)[0])
    last = count if last is None else min(last, count)
    if last <= first:
        return np.empty(0, np.uint32)
    blocks = -(-count // BLOCK)
    starts = np.frombuffer(payload, "<u4", blocks + 1, 4).astype(np.int64) + 4 * (blocks + 2)
    lo, hi = first // BLOCK, -(-last // BLOCK)
    data = np.frombuffer(payload, np.uint8)
    heads = data[starts[lo:hi, None] + np.arange(6)]
    width = heads[:, 4].astype(int)
    out = np.zeros((hi - lo, BLOCK, 4), np.uint8)
    for w in np.unique(width).tolist():
        rows = np.flatnonzero(width == w)
        out[rows, :, :w] = data[starts[lo + rows, None] + 6 + np.arange(BLOCK * w)].reshape(len(rows), BLOCK, w)
    out = out.view("<u4").reshape(hi - lo, BLOCK)
    for row in np.flatnonzero(heads[:, 5]).tolist():
        n, at = int(heads[row, 5]), int(starts[lo + row]) + 6 + BLOCK * int(width[row])
        out[row, data[at:at + n]] = np.frombuffer(payload, "<u4", n, at + n)
    out += np.ascontiguousarray(heads[:, :4]).view("<u4")
    return out.reshape(-1)[first - lo * BLOCK:last - lo * BLOCK]


class Codes(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


class CachedEncoder:
    """The tokenizer's ids of a text, looked up word by word.

    Right for tokenizers that never join characters across white space. Words met for
    the first time are encoded together, in one call, and kept while there is room.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.code = Codes()
        self.starts, self.ids = np.zeros(1, np.int64), np.empty(0, np.uint32)

    def _ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and the number per word.

        Words are encoded as one text with a mark between them, which is much faster than
        one by one. The mark is a control character with an id of its own.
        """
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        texts = [f" {MARK} ".join(w.decode() for w in words[at:at + 256]) + f" {MARK}" for at in range(0, len(words), 256)]
        ids = np.fromiter(chain.from_iterable(
            e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)), np.uint32)
        ends = np.flatnonzero(ids == mark[0])
        if len(mark) == 1 and len(ends) == len(words):
            return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(map(len, encoded), np.int64)

    def _learn(self, words: list[bytes]) -> None:
        ids, sizes = self._ids(words)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, ``end_id`` after each text, and the number per text."""
        split = [t.encode().split() if t else [] for t in texts]
        known = len(self.code)
        per_text = np.fromiter(map(len, split), np.int64, len(split))
        codes = np.fromiter(map(self.code.__getitem__, chain.from_iterable(split)), np.int64, int(per_text.sum()))
        new = list(islice(self.code, known, None))
        if new:
            self._learn(new)
        size = self.starts[codes + 1] - self.starts[codes]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[codes] - ends[:-1], size)]
        text_ends = ends[np.cumsum(per_text)]
        if len(self.code) > CACHED_WORDS:
            for word in new[max(0, CACHED_WORDS - known):]:
                del self.code[word]
            self.starts = self.starts[:len(self.code) + 1]
            self.ids = self.ids[:self.starts[-1]]
        return (np.insert(ids, text_ends, np.uint32(end_id)),
                np.diff(text_ends, prepend=0) + 1)


class SharedEncoder:
    """One encoder for all tasks of a Python worker, if broadcast.

    Spark drops a broadcast value from a worker that goes on to other work, and with it the
    words that the encoder keeps, which may take hundreds of megabytes.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer_file = tokenizer_file

    @cached_property
    def encoder(self) -> CachedEncoder:
        return CachedEncoder(self.tokenizer_file)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, id_col: str = "doc_id",
                      text_col: str = "text", order: list[Column] | None = None) -> DataFrame:
    """Encode whole texts and write them to ``path`` in ascending order of ``order``, or else of ``id_col``.

    Every document ends with ``end_id``; a null or empty text has only that. Rows with the
    same id are all written, without an ``order`` by their text; null ids then come first. Each file
    holds one range of the order, as rows of ``SEGMENT_SCHEMA``. Returns the files' rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(SharedEncoder(tokenizer_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, segment = shared.value.encoder, TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids, held = [], [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                piece = batch.slice(at, TEXTS_AT_ONCE)
                new, per_text = encoder.encode(piece.column(1).to_pylist(), end_id)
                doc_ids += piece.column(0).to_pylist()
                lengths.append(per_text)
                ids.append(new)
                held += len(new)
                if held >= SEGMENT_IDS:
                    yield _segment(part, segment, doc_ids, lengths, ids)
                    doc_ids, lengths, ids, held, segment = [], [], [], 0, segment + 1
        if doc_ids:
            yield _segment(part, segment, doc_ids, lengths, ids)

    keys = {f"order{i}": column for i, column in enumerate(order or [])}
    ordered = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"),
                          *[column.alias(name) for name, column in keys.items()])
    ordered = (ordered.repartitionByRange(*(keys or ["id"])).sortWithinPartitions(*(keys or ["id", "text"]))
               .select("id", "text"))
    ordered.mapInArrow(encode, SEGMENT_SCHEMA).write.option("maxRecordsPerFile", 16).parquet(path)
    return docs.sparkSession.read.schema(SEGMENT_SCHEMA).parquet(path)


def _segment(part, segment, doc_ids, lengths, ids) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([segment], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
         pa.array([np.concatenate(lengths)], pa.list_(pa.int32())), pa.array([encode_ids(np.concatenate(ids))])],
        ["part", "segment", "doc_ids", "lengths", "payload"])


def read_documents(segments: DataFrame) -> DataFrame:
    """Decode token files: ``(doc_id, start, n_tokens, ids_crc32)`` per document.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` is the checksum of
    its ids as little-endian unsigned 32-bit integers.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, segment, doc_ids, lengths, payload in zip(*(batch.column(i) for i in range(5))):
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths, dtype=np.int64)
                data = memoryview(decode_ids(payload.as_py()).tobytes())
                crc = [zlib.crc32(data[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, part.as_py(), np.int32)), pa.array(np.full(n, segment.as_py(), np.int32)),
                     doc_ids.values, pa.array(ends - lengths), pa.array(lengths.astype(np.int64)), pa.array(crc, pa.int64())],
                    ["part", "segment", "doc_id", "within", "n_tokens", "ids_crc32"])

    # One row per segment: few, whatever the number of documents.
    sizes = segments.select("part", "segment", F.expr("aggregate(lengths, 0L, (s, n) -> s + n)").alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    starts = sizes.join(before, "part").select(
        "part", "segment",
        (F.col("part_start") + F.sum("n").over(Window.partitionBy("part").orderBy("segment")) - F.col("n")).alias("before"))
    found = segments.mapInArrow(decode, "part int, segment int, doc_id bigint, within bigint, n_tokens bigint, ids_crc32 bigint")
    return (found.join(starts, ["part", "segment"])
            .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))


def token_file_digest(docs: DataFrame, tokenizer_file: str, order: list[Column] | None = None) -> DataFrame:
    """Write the documents as token files in a new folder and read them back."""
    return read_documents(write_token_files(docs, new_work_dir(docs.sparkSession, "token-files"), tokenizer_file, order=order))
