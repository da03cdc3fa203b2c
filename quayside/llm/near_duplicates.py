"""Near-duplicate documents by bottom-k sketches of one hash function.

A document's sketch is the ``SKETCH`` smallest hashes of its shingles. Two documents
with a Jaccard similarity of 0.8 share most of the values that either sketch retains, so
runs of adjacent retained values occur in both. Inverted lists of these runs give
candidates; estimates on the union of two sketches drop the hopeless ones, and the full
sets decide.

Lists never form all pairs. In each round they compare their members with one of them, the
hub, unless they are known to be connected. Hubs change from round to round, as long as they
link more than one in a hundred. Members that share a list but are still not connected are
then all compared with each other, in blocks, so no link between groups is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.bloom import blocks_for, bloom_filter, may_contain
from quayside.llm.rows import without_rows
from quayside.llm.words import lower_words
from quayside.operators.components import components_of_links
from quayside.session import new_work_dir

SKETCH = 96                # at 0.8, about one pair of long texts in a million shares no run
PERCENT = 80               # similarity from which two documents are linked
SLACK = 5                  # standard errors by which an estimate may miss
HUBS = 16                  # different hubs that the lists of one group have in a round
BLOCK_DOCS = 128           # documents that a block compares with others at once, about
BLOCK_HASHES = 250_000     # hashes of either side of a block, about

_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _C
    x = (x ^ (x >> np.uint64(29))) * _C
    return x ^ (x >> np.uint64(32))


def word_hash(word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


def shingle_hashes(text: str | None, width: int, seen: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of the different ``width``-word shingles of a text.

    A text with fewer words is one shingle, one without words has none. ``seen`` keeps
    the hashes of words met before.
    """
    words = lower_words(text)
    for word in set(words).difference(seen):
        seen[word] = word_hash(word)
    h = np.fromiter(map(seen.__getitem__, words), np.uint64, len(words))
    width = min(width, len(h))
    if not width:
        return h
    n = len(h) - width + 1
    out = np.full(n, width, np.uint64)
    for at in range(width):
        out = _mix(out * _A + h[at:at + n] * _B + np.uint64(at))
    return np.unique(out)


def run_lengths(size: int) -> range:
    """How many adjacent values make a key, for a set of this size.

    Two sets with a union of u and a similarity of 0.8 differ in at most u / 5 values, so
    some run of 4 is in both if u > 15, of 3 if u > 9, of 2 if u > 4; smaller ones are equal.
    A partner's union has ``size`` to 1.25 * ``size`` values.
    """
    return range(min(4, 1 + (size > 4) + (size > 9) + (size > 15)), 1 + min(4, 1 + sum(size * 5 // 4 > n for n in (4, 9, 15))))


def run_keys(hashes: np.ndarray) -> np.ndarray:
    sketch, out = hashes[:SKETCH], []
    for length in run_lengths(len(hashes)):
        n = len(sketch) - length + 1
        if length > 1 and n > 0:
            key = np.full(n, length, np.uint64)
            for at in range(length):
                key = _mix(key * _A + sketch[at:at + n])
            out.append(key)
    return np.unique(np.concatenate(out)) if out else np.empty(0, np.uint64)


def _sets(docs: DataFrame, width: int, keys: bool) -> DataFrame:
    """``(id, n, same, data)``: set size, a 128-bit hash of the set, and its run keys or all its hashes."""
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                piece = batch.slice(at, 512)
                if len(seen) > 200_000:
                    seen.clear()
                sets = [shingle_hashes(t, width, seen) for t in piece.column(1).to_pylist()]
                data = [run_keys(s) if keys else s for s in sets]
                ends = np.cumsum([0, *map(len, data)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), pa.array(list(map(len, sets)), pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(data).view(np.int64)))],
                    ["id", "n", "same", "data"])
    return docs.mapInArrow(hash_texts, "id bigint, n bigint, same binary, data array<bigint>")


def _confirm(pairs: DataFrame) -> DataFrame:
    """Pairs whose sets ``x`` and ``y`` are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(x.values.to_numpy().view(np.uint64), y.values.to_numpy().view(np.uint64))
                    for x, y in zip(batch.column("x"), batch.column("y"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return pairs.select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint")


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted sets reach the similarity. Large ones are estimated first, by the
    share of the smallest values of their union that both have."""
    if 100 * min(len(x), len(y)) < PERCENT * max(len(x), len(y)):
        return False
    if min(len(x), len(y)) > 8 * SKETCH:
        union = np.union1d(x[:SKETCH], y[:SKETCH])[:SKETCH]
        share = (np.isin(union, x[:SKETCH]) & np.isin(union, y[:SKETCH])).mean()
        if share < PERCENT / 100 - SLACK * (0.16 / SKETCH) ** 0.5:
            return False
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= PERCENT * (len(x) + len(y) - both)


def _compare_block(left: pa.Table, right: pa.Table) -> pa.Table:
    """Links between similar documents of both sides, one for each left document and right group."""
    def parts(side: pa.Table):
        data = side.column("data").combine_chunks()
        return (side.column("node").to_numpy(), side.column("group").to_numpy(),
                data.flatten().to_numpy(), data.value_lengths().to_numpy().astype(np.int64))

    links: dict[tuple[int, int], tuple[int, int]] = {}
    if left.num_rows and right.num_rows:
        (nodes, groups, x, sizes), (others, other_groups, y, other_sizes) = parts(left), parts(right)
        hashes, codes = np.unique(x, return_inverse=True)
        has = np.zeros((len(hashes), len(nodes)), np.uint8)
        has[codes, np.repeat(np.arange(len(nodes)), sizes)] = 1
        at = np.minimum(np.searchsorted(hashes, y), len(hashes) - 1)
        known, ends = hashes[at] == y, np.cumsum(other_sizes)
        for other, group, size, end in zip(others.tolist(), other_groups.tolist(), other_sizes.tolist(), ends.tolist()):
            both = has[at[end - size:end][known[end - size:end]]].sum(axis=0, dtype=np.int32)
            for i in np.flatnonzero((100 * both >= PERCENT * (sizes + size - both)) & (groups != group)).tolist():
                links[i, group] = (int(nodes[i]), other)
    return pa.table({"id": pa.array([a for a, _ in links.values()], pa.int64()),
                     "node": pa.array([b for _, b in links.values()], pa.int64())})


def _links_across_groups(lists: DataFrame, full: DataFrame, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Links ``(id, node)`` between documents of different groups that share one of ``lists``.

    At least one of two such documents is outside the list's largest group. These documents
    are put into blocks, by a list that they share, and each block is compared with all
    documents that share any list with it, a bounded piece of them at a time.
    """
    members = lists.groupBy("key", "group").agg(F.count("*").alias("members"))
    main = members.groupBy("key").agg(F.sum("members").alias("size"),
                                      F.expr("max_by(group, struct(members, group))").alias("main"))
    outside = stored(lists.join(main, "key").where("group != main").select("key", "node", "n", "group", "size"), "outside")
    homes = outside.groupBy("node", "n", "group").agg(F.expr("max(struct(size, key)).key").alias("home"))
    blocks = homes.groupBy("home").agg(
        F.expr(f"greatest(ceil(count(*) / {BLOCK_DOCS}), ceil(sum(n) / {BLOCK_HASHES}))").alias("blocks"))
    placed = stored(homes.join(blocks, "home").select(
        "home", F.expr("pmod(xxhash64(node), blocks)").alias("block"), "node", "n", "group"), "placed")
    keys = (outside.select("key", "node").join(placed.drop("group"), "node").groupBy("home", "block", "key")
            .agg(F.min("n").alias("least"), F.max("n").alias("most")))
    # A document shares many lists with a block. They meet in its arrays, so that it is one row per list, not per block.
    keys = keys.groupBy("key").agg(F.collect_list(F.struct("home", "block", "least", "most")).alias("near"))
    near = f"filter(near, b -> 100 * n >= {PERCENT} * b.least and 100 * b.most >= {PERCENT} * n)"
    met = lists.join(keys, "key").select("node", "n", "group", F.expr(f"transform({near}, b -> struct(b.home, b.block))").alias("near"))
    met = met.groupBy("node", "n", "group").agg(F.flatten(F.collect_list("near")).alias("near"))
    others = stored(met.select("node", "n", "group", F.explode(F.array_distinct("near")).alias("at"))
                    .select("at.*", "node", "n", "group"), "others")
    pieces = others.groupBy("home", "block").agg(F.expr(f"ceil(sum(n) / {BLOCK_HASHES})").alias("pieces"))
    data = full.withColumnRenamed("id", "node")
    columns = ["home", "block", "piece", "node", "group", "data"]
    left = (placed.join(pieces, ["home", "block"]).withColumn("piece", F.explode(F.expr("sequence(0L, pieces - 1)")))
            .join(data, "node").select(*columns).toDF(*columns))
    right = (others.join(pieces, ["home", "block"]).withColumn("piece", F.expr("pmod(xxhash64(node, 1), pieces)"))
             .join(data, "node").select(*columns).toDF(*columns))
    return left.groupBy(*columns[:3]).cogroup(right.groupBy(*columns[:3])).applyInArrow(_compare_block, "id bigint, node bigint")


def near_duplicates(docs: DataFrame, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of 0.8 or more.

    Returns ``(doc_id, n_shingles, component_id, kept)`` per input row. ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks the document with that id. Rows with
    the same id count as one document and share its component. Texts without words, and rows
    without an id, are linked with nothing; the latter have no component and are kept.
    """
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    sets = stored(_sets(texts, width, keys=True), "sets")
    # Copies with the same set are one node, named by their smallest id.
    linkable = sets.where("id is not null and n > 0")
    first = linkable.groupBy("same").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    copies = linkable.select("id", "same").join(first.where("copies > 1"), "same").where("id != node").select("id", "node")
    nodes = linkable.join(first.select("same", F.col("node").alias("id")), ["same", "id"], "left_semi")
    lists = nodes.select(F.col("id").alias("node"), "n", F.explode("data").alias("key"))
    shared = stored(lists.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "shared")
    blocks = blocks_for(shared.count())
    lists = (lists.withColumn("filter", bloom_filter(shared, "key", blocks).scalar())
             .where(may_contain("filter", "key", blocks)).drop("filter").join(shared, "key"))
    lists = stored(lists.distinct(), "lists")
    # A document that shares much with many others makes a good hub.
    central = stored(lists.groupBy("node").agg(F.sum("size").alias("rank")), "central")

    # Near copies share many runs. Of lists with the same members, one finds the same links.
    members = [F.count("*").alias("size")] + [F.expr(f"bit_xor(xxhash64(node, {i}))").alias(f"mark{i}") for i in (1, 2)]
    different = lists.groupBy("key").agg(*members).groupBy("size", "mark1", "mark2").agg(F.min("key").alias("key"))
    lists = stored(lists.join(different.select("key"), "key", "left_semi"), "different-lists")

    members = central.select(F.col("node").alias("id"))
    blocks = blocks_for(members.count())
    wanted = (texts.withColumn("filter", bloom_filter(members, "id", blocks).scalar())
              .where(may_contain("filter", "id", blocks)).select("id", "text").join(members, "id"))
    full = stored(_sets(wanted, width, keys=False).dropDuplicates(["id", "same"]).select("id", "data"), "full")

    links = stored(copies.distinct(), "copies")
    lists = (lists.join(central, "node")
             .select("node", "n", "rank", "key", F.col("node").alias("group")))
    tested, number = None, 0
    while True:
        rank = "rank" if number == 0 else f"xxhash64(node, pmod(key, {HUBS}), {number})"
        hubs = (lists.groupBy("key")
                .agg(F.expr(f"max_by(struct(node, n, group), struct({rank}, node))").alias("hub"),
                     F.expr("min(group) != max(group)").alias("open")).where("open").drop("open"))
        # Lists whose members are all connected are done.
        lists = stored(lists.join(hubs, "key"), f"lists-{number}")
        pairs = (lists.where(f"group != hub.group and 100 * least(n, hub.n) >= {PERCENT} * greatest(n, hub.n)")
                 .select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")))
        pairs = pairs.distinct() if tested is None else pairs.distinct().join(tested, ["a", "b"], "left_anti")
        pairs = stored(pairs, f"pairs-{number}")
        tested = pairs if tested is None else tested.unionByName(pairs)
        # Only the sets that a round compares are shuffled, not all of them again.
        left = full.select(F.col("id").alias("a"), F.col("data").alias("x"))
        right = full.select(F.col("id").alias("b"), F.col("data").alias("y")).join(pairs.select("b"), "b", "left_semi")
        found = stored(_confirm(pairs.join(left, "a").join(right, "b"))
                       .select(F.col("b").alias("id"), F.col("a").alias("node")), f"links-{number}")
        links, number = links.unionByName(found), number + 1
        group_of = lists.select("node", "group").distinct()
        joined = components_of_links(
            found.join(group_of.toDF("id", "x"), "id").join(group_of.toDF("node", "y"), "node"), "x", "y")
        lists = (lists.drop("hub").join(joined.withColumnRenamed("node", "group"), "group", "left")
                 .select("node", "n", "rank", "key", F.coalesce("component", "group").alias("group")))
        if 100 * found.count() <= pairs.count():
            break
    if not lists.isEmpty():
        links = links.unionByName(stored(_links_across_groups(lists, full, stored), "links-across"))
    groups = components_of_links(links, "id", "node")
    return (sets.select("id", "n").join(groups.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id is null or doc_id = component_id")))


def keep_one_of_each(docs: DataFrame, text_col: str = "text", in_files: bool = False) -> DataFrame:
    """The first row of ``docs`` of each group of near duplicates, with all columns.

    Rows count one by one, whatever their ids: of equal rows with words, one is kept. ``in_files`` as in ``without_rows``.
    """
    return without_rows(docs, lambda rows, number: near_duplicates(
        rows, id_col=number, text_col=text_col).where("not kept").select("doc_id"), in_files)
