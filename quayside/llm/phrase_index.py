"""Benchmark decontamination with a distributed positional inverted index.

The corpus is indexed in shards. A shard is one row that holds the postings of a
bounded run of documents: its sorted terms, the positions of each term, and a
directory of its documents. Phrases are looked up in every shard, from their rarest
term on, so no term's postings ever meet in one place, however frequent the term is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.rows import without_rows
from quayside.llm.words import alnum_words
from quayside.session import new_work_dir

SHARD_TOKENS = 500_000     # a shard is closed once it holds so many tokens
BLOCK_TOKENS = 2_000_000   # phrases are looked up in blocks of about so many words

INDEX_SCHEMA = ("terms array<binary>, term_starts array<int>, positions array<int>, "
                "doc_ids array<bigint>, doc_starts array<int>")


def _shard(words: list[bytes], doc_ids: list, doc_starts: list[int]) -> dict:
    encoded = pa.array(words, pa.binary()).dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    terms = encoded.dictionary
    order = np.argsort(codes, kind="stable")  # positions by term, ascending within each
    starts = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(terms)))])
    return {"terms": terms, "term_starts": starts, "positions": order, "doc_ids": doc_ids, "doc_starts": doc_starts}


def _as_batch(shard: dict) -> pa.RecordBatch:
    def one(values, kind):
        values = values if isinstance(values, pa.Array) else pa.array(values, kind)
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    return pa.RecordBatch.from_arrays(
        [one(shard["terms"], pa.binary()), one(shard["term_starts"], pa.int32()), one(shard["positions"], pa.int32()),
         one(shard["doc_ids"], pa.int64()), one(shard["doc_starts"], pa.int32())],
        ["terms", "term_starts", "positions", "doc_ids", "doc_starts"])


def build_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the postings of every word of every document to ``path`` and return them.

    Documents keep their rows: repeated and null ids are separate directory entries,
    and null or empty texts are documents without words.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, ids, starts = [], [], [0]
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words += alnum_words(text.as_py())
                ids.append(doc_id)
                starts.append(len(words))
                if len(words) >= SHARD_TOKENS:
                    yield _as_batch(_shard(words, ids, starts))
                    words, ids, starts = [], [], [0]
        if ids:
            yield _as_batch(_shard(words, ids, starts))

    docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(index, INDEX_SCHEMA).write.option("maxRecordsPerFile", 8).parquet(path)
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(path)


def windows_of(items: list[tuple[str | None, str | None]], width: int) -> tuple[list[str | None], list[list[bytes]], np.ndarray]:
    """Items, different windows of ``width`` consecutive words, and which item has which window.
    An item with fewer words is one window."""
    names, found, pairs = [], {}, set()
    for name, text in items:
        words = alnum_words(text)
        names.append(name)
        for at in range(max(1, len(words) - width + 1) if words else 0):
            window = tuple(words[at:at + width])
            pairs.add((found.setdefault(window, len(found)), len(names) - 1))
    return names, [list(w) for w in found], np.array(sorted(pairs), np.int64).reshape(-1, 2)


def _near(places: np.ndarray, wanted: np.ndarray, slop: int) -> np.ndarray:
    """Which of ``wanted`` have one of the sorted ``places`` at most ``slop`` away."""
    at = np.searchsorted(places, wanted - slop)
    near = at < len(places)
    near[near] = places[at[near]] <= wanted[near] + slop
    return near


def find_in_shard(shard: dict, phrases: list[list[bytes]], slop: int = 0) -> Iterator[tuple[int, np.ndarray]]:
    """Phrase number and first positions of each phrase that occurs in the shard.

    Postings are moved back by the term's offset in the phrase and intersected, rarest
    term first. With ``slop``, each term may stand that many words from its place.
    """
    code = {term: i for i, term in enumerate(shard["terms"])}
    starts, positions = shard["term_starts"], shard["positions"]
    doc_starts = np.asarray(shard["doc_starts"])
    for number, phrase in enumerate(phrases):
        codes = [code.get(word, -1) for word in phrase]
        if -1 in codes:
            continue
        order = sorted(range(len(phrase)), key=lambda i: starts[codes[i] + 1] - starts[codes[i]])
        first = None
        for i in order:
            places = positions[starts[codes[i]]:starts[codes[i] + 1]] - i
            first = places if first is None else first[_near(places, first, slop)]
            if not len(first):
                break
        else:
            doc = np.searchsorted(doc_starts, np.maximum(first, 0), "right") - 1
            first = first[(first >= doc_starts[doc]) & (first + len(phrase) <= doc_starts[doc + 1])]
            if len(first):
                yield number, first


# Places where a phrase stands and its length; separately, which document has which item.
FOUND_SCHEMA = "found_first array<int>, found_words array<int>, item_doc array<int>, item array<string>"
RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_hit bigint, items array<string>"


def item_blocks(items: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str | None, str]]]:
    """The items in blocks of bounded size, at least one block."""
    block, size = [], 0
    for item, text in items.select(F.col(item_col).cast("string"), text_col).dropna(subset=[text_col]).toLocalIterator():
        block.append((item, text))
        size += len(alnum_words(text))
        if size >= BLOCK_TOKENS:
            yield block
            block, size = [], 0
    yield block


def find_overlaps(docs: DataFrame, items: DataFrame, width: int = 10, slop: int = 0, id_col: str = "doc_id",
                  text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Find benchmark passages in the corpus: ``(doc_id, n_words, n_hit, items)`` per input row.

    ``n_hit`` counts document words inside any occurrence of any window of ``width``
    consecutive item words; ``items`` lists, sorted, the ids of the items with such a
    window. Items without an id count in ``n_hit`` but are not listed. Items or documents
    without words match nothing. With
    ``slop`` above 0, windows also match with each word up to that many places off.
    A large benchmark is looked up block by block, of which only one is held at a time; what
    a block finds is written with the shard's row for the next.
    """
    work = new_work_dir(docs.sparkSession, "phrase-index")
    index = build_index(docs, f"{work}/0", id_col, text_col)
    shards = index.select("*", *[F.array().cast(kind).alias(name)
                                 for name, kind in (field.split() for field in FOUND_SCHEMA.split(", "))])
    blocks = item_blocks(items, item_col, item_text_col)
    block = next(blocks)
    for number, following in enumerate(blocks, 1):
        schema = f"{INDEX_SCHEMA}, {FOUND_SCHEMA}"
        shards.mapInArrow(_search(block, width, slop, False), schema).write.option("maxRecordsPerFile", 8).parquet(f"{work}/{number}")
        shards, block = docs.sparkSession.read.schema(schema).parquet(f"{work}/{number}"), following
    return shards.mapInArrow(_search(block, width, slop, True), RESULT_SCHEMA)


def _search(block: list[tuple[str | None, str]], width: int, slop: int, last: bool):
    names, phrases, pairs = windows_of(block, width)
    items_of = [[] for _ in phrases]
    for window, item in pairs.tolist():
        items_of[window].append(item)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                row = batch.slice(r, 1)
                cells = {name: row.column(i).flatten() for i, name in enumerate(batch.schema.names)}
                shard = {k: v.to_pylist() if pa.types.is_binary(v.type) else v.to_numpy(zero_copy_only=False)
                         for k, v in cells.items() if k in ("terms", "term_starts", "positions", "doc_starts")}
                starts, places, items = shard["doc_starts"], [], {}
                for number, first in find_in_shard(shard, phrases, slop):
                    places.append((first, np.full(len(first), len(phrases[number]))))
                    for doc in np.unique(np.searchsorted(starts, np.maximum(first, 0), "right") - 1).tolist():
                        items.setdefault(doc, set()).update(items_of[number])
                new = [*(np.concatenate(x) for x in zip(*places))] if places else [[], []]
                new += [[doc for doc, own in items.items() for _ in own], [names[item] for own in items.values() for item in own]]
                for name, values in zip(("found_first", "found_words", "item_doc", "item"), new):
                    cells[name] = pa.concat_arrays([cells[name], pa.array(values, cells[name].type)])
                yield _summary(cells) if last else pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in cells.values()],
                    batch.schema.names)
    return search


def _summary(cells: dict[str, pa.Array]) -> pa.RecordBatch:
    """One row per document of the shard."""
    starts = cells["doc_starts"].to_numpy()
    first, length = cells["found_first"].to_numpy(), cells["found_words"].to_numpy()
    edge = np.bincount(first, minlength=starts[-1] + 1) - np.bincount(first + length, minlength=starts[-1] + 1)
    hits = np.concatenate([[0], np.cumsum(np.cumsum(edge[:-1]) > 0)])
    items = [set() for _ in cells["doc_ids"]]
    for doc, item in zip(cells["item_doc"].to_pylist(), cells["item"].to_pylist()):
        if item is not None:
            items[doc].add(item)
    return pa.RecordBatch.from_arrays(
        [cells["doc_ids"], pa.array(np.diff(starts), pa.int64()),
         pa.array(hits[starts[1:]] - hits[starts[:-1]], pa.int64()),
         pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
        ["doc_id", "n_words", "n_hit", "items"])


def drop_overlapping(docs: DataFrame, items: DataFrame, in_files: bool = False) -> DataFrame:
    """The rows of ``docs`` that repeat no passage of the items, with all columns, whatever their ids.

    ``in_files`` as in ``without_rows``.
    """
    return without_rows(docs, lambda rows, number: find_overlaps(
        rows, items, id_col=number).where("n_hit > 0").select("doc_id"), in_files)
