"""Which tokens of two tokenizers stand for the same bytes, over a whole corpus.

Both tokenizers cut a text into pieces of bytes. Every piece ends at a byte offset, and the
offsets of a document are running sums of piece lengths. Joining the offsets of both sides
gives the *links* (two tokens that share bytes) and the *groups* (the smallest runs of tokens
that begin and end together). The steps inside a task are Arrow kernels on whole columns:
flattened token lists with their parent documents, running sums, hash joins and grouped
counts. Spark spreads the documents, merges the counts and joins them back.

How often a pair of ids is linked is a figure of the whole corpus. The commonest pairs, a
bounded number, go to every task; all others are joined by a shuffle, so no pair is left out
and no frequent pair gathers in one task.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import new_work_dir

SLICE_CHARS = 1_000_000     # texts handled at once in a task; a longer text is a slice of its own
COMMON_PAIRS = 400_000      # pairs whose counts every task holds, 8 MB

# How byte-level vocabularies split text into words, as their publishers state it.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, times array<int>")


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: themselves if printable, else from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePieces:
    """A byte-level vocabulary file. Its special tokens are plain text here."""

    def __init__(self, path: str):
        import tiktoken
        with open(path, encoding="utf-8") as file:
            read = json.load(file)
        special = {token["id"] for token in read["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in word): i for word, i in read["model"]["vocab"].items() if i not in special}
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.bytes_of[i] = piece
        self._encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + text) for text in texts]


class SentencePieces:
    """A sentence-piece model, which puts the leading space itself."""

    def __init__(self, path: str):
        import sentencepiece
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes_of = [self._bytes(i) for i in range(self._model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def load_pieces(path: str):
    """The tokenizer of a file: ``.json`` is byte-level, anything else a sentence-piece model."""
    return BytePieces(path) if path.endswith(".json") else SentencePieces(path)


@lru_cache(maxsize=4)
def _columns(path: str) -> tuple[pa.Array, pa.Array]:
    """Length in bytes and decimal digits of every id."""
    pieces = load_pieces(path).bytes_of
    return pa.array(map(len, pieces), pa.int64()), pa.array(map(str, range(len(pieces))), pa.string())


def _encode(texts: list[str | None], path: str) -> list[list[int]]:
    """Ids per text; none if the text is empty or its pieces don't give back a space and the text."""
    pieces = load_pieces(path)
    whole = [text or "" for text in texts]
    return [ids if text and b"".join(map(pieces.bytes_of.__getitem__, ids)) == b" " + text.encode() else []
            for text, ids in zip(whole, pieces.encode(whole))]


def _tokens(ids: list[list[int]], lengths: pa.Array, side: str) -> pa.Table:
    """One row per token: its document, its id and the byte at which it ends.

    The sums run on from document to document. All documents have as many bytes on the one
    side as on the other, so an end belongs to one document and means the same on both sides.
    """
    lists = pa.array(ids, pa.list_(pa.int32()))
    flat = lists.flatten()
    return pa.table({"end": pc.cumulative_sum(lengths.take(flat)), f"doc_{side}": pc.list_parent_indices(lists), side: flat})


def link_tokens(a_ids: list[list[int]], b_ids: list[list[int]], a_lengths: pa.Array, b_lengths: pa.Array) -> pa.Table:
    """Every pair of tokens that share bytes, in order: ``doc``, ``a``, ``b``, and whether each of them ends there.

    Between two neighbouring ends of either side lies exactly one link, namely that of the two
    tokens which end there or next.
    """
    ends = _tokens(a_ids, a_lengths, "a").join(_tokens(b_ids, b_lengths, "b"), "end", join_type="full outer", use_threads=False)
    ends = ends.sort_by("end").combine_chunks()
    return pa.table({
        "doc": pc.fill_null_backward(pc.coalesce(ends["doc_a"], ends["doc_b"])),
        "a": pc.fill_null_backward(ends["a"]), "b": pc.fill_null_backward(ends["b"]),
        "ends_a": pc.is_valid(ends["a"]), "ends_b": pc.is_valid(ends["b"])})


def _joined(strings: pa.Array, ends: pa.Array, mark: str) -> pa.Array:
    """``strings`` joined by ``mark`` in runs that stop at the given counts."""
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends.cast(pa.int32())])
    return pc.binary_join(pa.ListArray.from_arrays(offsets, strings), mark)


def _running(flags: pa.ChunkedArray) -> pa.ChunkedArray:
    return pc.cumulative_sum(flags.cast(pa.int64()))


def _per_document(keys: pa.Array, values: pa.Array, n: int) -> pa.Array:
    """``values`` placed at the positions ``keys`` of an array of length ``n``; elsewhere 0."""
    found = pc.index_in(pa.array(range(n), pa.int64()), keys.cast(pa.int64()))
    return pc.fill_null(values.take(found), 0)


def align_slice(rows: pa.RecordBatch | pa.Table, a_file: str, b_file: str) -> pa.Table:
    """One row of figures per text, with its different pairs of ids and how often each is linked."""
    texts = rows["text"].to_pylist()
    (a_lengths, a_digits), (b_lengths, b_digits) = _columns(a_file), _columns(b_file)
    a_ids, b_ids = _encode(texts, a_file), _encode(texts, b_file)
    for i, (a, b) in enumerate(zip(a_ids, b_ids)):
        if not a or not b:
            a_ids[i], b_ids[i] = [], []
    links, n = link_tokens(a_ids, b_ids, a_lengths, b_lengths), len(texts)

    both = pc.and_(links["ends_a"], links["ends_b"])
    a_words = _joined(a_digits.take(pa.chunked_array([pc.filter(links["a"], links["ends_a"]).combine_chunks()])).combine_chunks(),
                      _running(links["ends_a"]).filter(both).combine_chunks(), ",")
    b_words = _joined(b_digits.take(pa.chunked_array([pc.filter(links["b"], links["ends_b"]).combine_chunks()])).combine_chunks(),
                      _running(links["ends_b"]).filter(both).combine_chunks(), ",")
    groups = pc.binary_join_element_wise(a_words, b_words, "|")
    per_doc = pa.table({"doc": links["doc"].cast(pa.int64()), "both": both.cast(pa.int64())}).group_by(
        "doc", use_threads=False).aggregate([("both", "sum"), ([], "count_all")]).combine_chunks()
    n_groups = _per_document(per_doc["doc"].combine_chunks(), per_doc["both_sum"].combine_chunks(), n)
    n_links = _per_document(per_doc["doc"].combine_chunks(), per_doc["count_all"].combine_chunks(), n)
    lines = _joined(groups, pc.cumulative_sum(n_groups), ";").to_pylist()

    pair = pc.add(pc.shift_left(links["a"].cast(pa.int64()), 32), links["b"].cast(pa.int64()))
    pairs = pa.table({"doc": links["doc"].cast(pa.int64()), "pair": pair}).group_by(
        ["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc").combine_chunks()
    sizes = pairs.group_by("doc", use_threads=False).aggregate([([], "count_all")]).combine_chunks()
    ends = pc.cumulative_sum(_per_document(sizes["doc"].combine_chunks(), sizes["count_all"].combine_chunks(), n))
    offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends.cast(pa.int32())])
    return pa.table({
        "row": rows["row"], "doc_id": rows["doc_id"].cast(pa.int64()),
        "n_a": pa.array(map(len, a_ids), pa.int64()), "n_b": pa.array(map(len, b_ids), pa.int64()),
        "n_groups": n_groups, "n_links": n_links,
        "groups_sha256": [hashlib.sha256(line.encode()).hexdigest() if ids else "" for line, ids in zip(lines, a_ids)],
        "pairs": pa.ListArray.from_arrays(offsets, pairs["pair"].combine_chunks()),
        "times": pa.ListArray.from_arrays(offsets, pairs["count_all"].combine_chunks().cast(pa.int32()))})


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows of at most ``SLICE_CHARS`` characters, or of one row."""
    start = chars = 0
    for i, size in enumerate(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_pylist()):
        if chars and chars + size > SLICE_CHARS:
            yield batch.slice(start, i - start)
            start, chars = i, 0
        chars += size
    if start < batch.num_rows:
        yield batch.slice(start)


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counted = pa.table({"pair": batch["pairs"].flatten()}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
        yield from counted.select(["pair", "count_all"]).rename_columns(["pair", "docs"]).to_batches()


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, in how many documents it is linked (``docs``), and whether no pair of its first id is in more (``best``)."""
    counts = aligned.select("pairs").mapInArrow(_partial_counts, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    counts = counts.withColumn("a", F.expr("shiftright(pair, 32)"))
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(most, "a").select("pair", "docs", F.expr("cast(docs = most as int) as best"))


def _weigh(batches: Iterator[pa.RecordBatch], common: pa.Table) -> Iterator[pa.RecordBatch]:
    """Per document the sums over its common pairs, and a row for each of its other pairs."""
    for batch in batches:
        row = batch["row"].take(pc.list_parent_indices(batch["pairs"]))
        links = pa.table({"row": row, "pair": batch["pairs"].flatten(), "times": batch["times"].flatten().cast(pa.int64())})
        links = links.join(common, "pair", join_type="left outer", use_threads=False)
        known = links.filter(pc.is_valid(links["docs"]))
        sums = pa.table({"row": known["row"], "n_best": pc.multiply(known["times"], known["best"]),
                         "count_sum": pc.multiply(known["times"], known["docs"])})
        rest = links.filter(pc.is_null(links["docs"])).select(["row", "pair", "times"])
        sums = sums.group_by("row", use_threads=False).aggregate([("n_best", "sum"), ("count_sum", "sum")])
        sums = sums.select(["row", "n_best_sum", "count_sum_sum"]).rename_columns(["row", "n_best", "count_sum"])
        columns = ["row", "pair", "times", "n_best", "count_sum"]
        for part in (sums, rest):
            for name in columns[1:]:
                if name not in part.column_names:
                    part = part.append_column(name, pa.nulls(part.num_rows, pa.int64()))
            yield from part.select(columns).to_batches()


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """One row per document: how its tokens of two tokenizers line up.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. ``n_a`` and ``n_b`` count
    the tokens, ``n_groups`` the shortest runs that begin and end together, ``n_links`` the pairs
    of tokens that share bytes. ``n_best`` counts the links whose pair of ids no other pair of the
    same first id exceeds in documents; ``count_sum`` adds up those documents over the links.
    ``groups_sha256`` is the checksum of the groups, written ``a1,a2|b1;a3|b2,b3``. Null and empty
    texts, and texts that either tokenizer does not give back byte by byte, have no tokens: zeros
    and an empty checksum. Rows with equal or null ids stay rows of their own.
    """
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "aligned")

    def align(batches):
        for batch in batches:
            for part in _slices(batch):
                yield from align_slice(part, a_file, b_file).to_batches()

    (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
     .mapInArrow(align, ALIGNED).write.parquet(path))
    aligned = spark.read.schema(ALIGNED).parquet(path)

    counts_path = new_work_dir(spark, "pair-counts")
    pair_counts(aligned).write.parquet(counts_path)
    counts = spark.read.schema("pair long, docs long, best int").parquet(counts_path)
    common = counts.orderBy(F.desc("docs"), "pair").limit(COMMON_PAIRS).toArrow()

    weighed = aligned.select("row", "pairs", "times").mapInArrow(
        lambda batches: _weigh(batches, common), "row long, pair long, times long, n_best long, count_sum long")
    # Sums of common pairs have no pair; a negative one of their own keeps them from meeting in one task.
    weighed = weighed.withColumn("pair", F.expr("coalesce(pair, -1 - row)"))
    sums = (weighed.join(counts, "pair", "left").groupBy("row")
            .agg(F.sum(F.expr("coalesce(n_best, times * best)")).alias("n_best"),
                 F.sum(F.expr("coalesce(count_sum, times * docs)")).alias("count_sum")))
    return (aligned.drop("pairs", "times").join(sums, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256"))
