"""Groups of near-equal embeddings, found through a product-quantised index.

A bounded sample fits the index: the centres of coarse lists, and for each part of a vector a
codebook for what remains after its list's centre is taken away. Then every row is indexed.

* **Lists.** A vector enters the list of its nearest centre, and every list whose centre is
  hardly farther. Two similar vectors nearly always share a list: of pairs right at a cosine
  of 0.93, 96 % and more do, at 0.97 more than 99.8 % (simulated, 64 dimensions, up to 5,000 lists).
* **Codes.** Within a list a query looks its distance to each vector's code up in tables. The
  code's own error is known per vector, so the bound for a match loses no pair.
* **Rerank.** What passes is compared by the exact cosine.

A list is compared as a whole, in tiles of bounded size; only counts and one representative
per connected set leave a tile, never pairs. A dense group, say a template with a million slight
variants, would still cost the square of its size. So the vectors right around a centre form
its *core*: so close to it that any two of them must match. They are counted, not compared, and
only vectors near that core are compared with its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.components import components_of_links
from quayside.session import new_work_dir

SAMPLE_ROWS = 50_000      # rows that fit the index, at most; the rows themselves are all indexed
LIST_ROWS = 8_192         # rows per list aimed at
ROWS_PER_CENTRE = 8       # of the sample, at least
TILE_ROWS = 32_768        # longer lists are compared in tiles of blocks of this size
PARTS, CODES = 8, 256
MARGIN = 0.8              # how much farther a further list may be, in typical moves between similar vectors
QUERIES = 256             # vectors that look up their distances at once


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres ** 2).sum(axis=1) / 2
    return np.concatenate([(half - points[i:i + 4096] @ centres.T).argmin(axis=1) for i in range(0, len(points), 4096)])


def _move(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The rounds of k-means: each centre moves to the mean of the points nearest to it."""
    for _ in range(5):
        nearest = _nearest(points, centres)
        order = np.argsort(nearest, kind="stable")
        used, starts, sizes = np.unique(nearest[order], return_index=True, return_counts=True)
        centres = centres.copy()
        centres[used] = np.add.reduceat(points[order], starts) / sizes[:, None]
    return centres


def _unit(rows: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


@dataclass
class VectorIndex:
    """Centres and codebooks for unit vectors that match from the cosine ``least`` on."""

    least: float
    centres: np.ndarray
    books: list[np.ndarray]

    @property
    def reach(self) -> float:
        """The greatest distance of two vectors that match."""
        return float(np.sqrt(2 - 2 * self.least))

    def within(self, reaches: float) -> float:
        """The cosine at a distance of so many reaches."""
        return 1 - (reaches * self.reach) ** 2 / 2

    def parts(self, rows: np.ndarray) -> list[np.ndarray]:
        return np.array_split(rows, len(self.books), axis=1)

    def encode(self, rest: np.ndarray) -> np.ndarray:
        return np.stack([_nearest(part, book) for part, book in zip(self.parts(rest), self.books)], axis=1).astype(np.uint8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([book[codes[:, i]] for i, book in enumerate(self.books)], axis=1)


def fit_index(sample: np.ndarray, rows: int, least: float) -> VectorIndex:
    """An index for so many ``rows``, fitted on some of them."""
    random, points = np.random.default_rng(0), _unit(sample)
    lists = max(1, min(-(-rows // LIST_ROWS), len(points) // ROWS_PER_CENTRE))
    index = VectorIndex(least, points[random.choice(len(points), lists, replace=False)], [])
    for _ in range(2):
        centres = _unit(_move(points, index.centres))
        sizes = np.bincount(_nearest(points, centres), minlength=len(centres))
        kept: list[int] = []  # centres so far apart that no member of one's core matches one of another's
        for i in np.argsort(-sizes, kind="stable"):
            if not kept or (centres[kept] @ centres[i]).max() < index.within(2):
                kept.append(int(i))
        index.centres = centres[kept]
    rest = points - index.centres[_nearest(points, index.centres)]
    some = random.permutation(len(rest))[:64 * CODES]
    for part in np.array_split(rest[some], min(PARTS, rest.shape[1]), axis=1):
        index.books.append(_move(part, part[:CODES]))
    return index


def usable_rows(column: pa.Array, dims: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the vectors that have a direction, of the length ``dims`` or the commonest one."""
    lengths = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    if dims is None:
        dims = int(np.bincount(lengths[lengths > 0]).argmax()) if (lengths > 0).any() else 1
    values = column.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(column)), lengths)
    rows = values[(lengths == dims)[row]].reshape(-1, dims).astype(np.float64)
    good = np.isfinite(rows).all(axis=1) & rows.any(axis=1)
    return np.flatnonzero(lengths == dims)[good], rows[good]


def _scaled(rows: np.ndarray) -> np.ndarray:
    """Rows divided by their largest entry, so that no square overflows or vanishes."""
    return rows / np.abs(rows).max(axis=1, keepdims=True)


ENTRY = "list int, core boolean, near boolean, vec_id long, row long, vector binary, codes binary, lists array<int>"


def _enter(batches: Iterator[pa.RecordBatch], index: VectorIndex) -> Iterator[pa.RecordBatch]:
    """The entries of each vector: one for a member of a core, else one for every list near enough."""
    dims = index.centres.shape[1]
    margin = MARGIN * np.sqrt(2 * (1 - index.least ** 2) / dims)
    for batch in (b.slice(i, 2048) for b in batches for i in range(0, b.num_rows, 2048)):
        places, rows = usable_rows(batch["vector"], dims)
        if not len(places):
            continue
        unit = _unit(_scaled(rows))
        cosines = unit @ index.centres.T
        best = cosines.max(axis=1, keepdims=True)
        core = best[:, 0] >= index.within(0.5) + 1e-9
        near = (cosines >= index.within(1.5) - 1e-9) & ~core[:, None]
        at, lists = np.nonzero(np.where(core[:, None], cosines == best, (cosines >= best - margin) | near))
        lists = lists.astype(np.int32)
        width = batch["vector"].type.value_type.bit_width // 8
        exact = rows.astype(f"f{width}") if pa.types.is_floating(batch["vector"].type.value_type) else rows
        codes = index.encode(unit[at] - index.centres[lists])
        ends = np.append(0, np.cumsum(np.bincount(at, minlength=len(places)))).astype(np.int32)
        of_row = pa.ListArray.from_arrays(pa.array(ends), pa.array(lists))
        source = pa.array(places[at])
        yield pa.RecordBatch.from_arrays(
            [batch["label"].take(source), pa.array(lists), pa.array(core[at]), pa.array(near[at, lists]),
             batch["vec_id"].take(source), batch["row"].take(source), pa.array([exact[i].tobytes() for i in at], pa.binary()),
             pa.array([c.tobytes() for c in codes], pa.binary()), of_row.take(pa.array(at))],
            names=["label", *[c.split()[0] for c in ENTRY.split(", ")]])


class Roots:
    """Connected sets over the members of a tile, each named by its first member."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.of[a], self.of[b]
            apart = x != y
            if not apart.any():
                return
            np.minimum.at(self.of, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while not np.array_equal(up := self.of[self.of], self.of):
                self.of = up


def _matches(index: VectorIndex, centre: np.ndarray, queries: np.ndarray, members: np.ndarray, codes: np.ndarray,
             same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a query and a member at the wanted cosine; if both are the same rows, each pair once."""
    found = centre + index.decode(codes)
    error = members - found
    # A query within reach of the member differs from it by at most reach * |error| in this product.
    bound = index.least - (members * error).sum(axis=1) - index.reach * np.linalg.norm(error, axis=1) - 1e-5
    bound = bound.astype(np.float32)
    for start in range(0, len(queries), QUERIES):
        rows, first = queries[start:start + QUERIES], start if same else 0
        near = np.repeat((rows @ centre).astype(np.float32)[:, None], len(members) - first, axis=1)
        for i, (part, book) in enumerate(zip(index.parts(rows), index.books)):
            near += (part @ book.T).astype(np.float32).take(codes[first:, i], axis=1)
        a, b = np.nonzero(near >= bound[first:])
        a, b = a + start, b + first
        if same:
            a, b = a[a < b], b[a < b]
        for i in range(0, len(a), 65_536):
            x, y = a[i:i + 65_536], b[i:i + 65_536]
            good = np.einsum("ij,ij->i", queries[x], members[y]) >= index.least
            yield x[good], y[good]


def _padded(lists: pa.ListArray) -> np.ndarray:
    """The lists of each row as columns, filled up with the largest number."""
    lengths = lists.value_lengths().to_numpy()
    out = np.full((len(lists), int(lengths.max())), np.iinfo(np.int32).max, np.int32)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _compare(tile: pa.Table, index: VectorIndex, width: str) -> pa.Table:
    """Links among the rows of a tile: per row with any, how many, and the first member of its connected set."""
    tile = tile.sort_by([("vec_id", "ascending"), ("row", "ascending")]).combine_chunks()
    side = tile["side"].to_numpy()
    kind, at = tile["kind"][0].as_py(), tile["list"][0].as_py()
    same = kind == "free" and tile["first"][0].as_py() == tile["second"][0].as_py()
    rows = _unit(_scaled(np.frombuffer(b"".join(tile["vector"].to_pylist()), width).reshape(tile.num_rows, -1).astype(np.float64)))
    codes = np.frombuffer(b"".join(tile["codes"].to_pylist()), np.uint8).reshape(tile.num_rows, -1)
    lists = _padded(tile["lists"].combine_chunks())
    left, right = (np.arange(tile.num_rows),) * 2 if same else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))
    links, roots = np.zeros(tile.num_rows, np.int64), Roots(tile.num_rows)
    for a, b in _matches(index, index.centres[at], rows[left], rows[right], codes[right], same):
        a, b = left[a], right[b]
        if kind == "free":  # a pair counts in the first list that it shares
            shared = (lists[a][:, :, None] == lists[b][:, None, :]) & (lists[a] < at)[:, :, None]
            first = ~shared.any(axis=(1, 2))
            a, b = a[first], b[first]
        links += np.bincount(a, minlength=len(links)) + np.bincount(b, minlength=len(links))
        roots.link(a, b)
    linked = pa.array(np.flatnonzero(links))
    return pa.table({"vec_id": tile["vec_id"].take(linked), "row": tile["row"].take(linked), "n": links[links > 0],
                     "least": tile["vec_id"].take(pa.array(roots.of[links > 0]))})


def _tiles(entries: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every entry in each tile that compares it. Most lists are one tile."""
    # Only lists longer than a tile, or with a core, need their sizes: a small part of all lists.
    special = sizes.where(f"core > 0 or free > {TILE_ROWS}").select(
        "label", "list", *[F.expr(f"cast(ceil({c} / {TILE_ROWS}) as int)").alias(f"{c}_blocks") for c in ("free", "near", "core")])
    block = "cast(pmod(xxhash64(row), {0}) as int)".format
    every = "transform(sequence(0, {0} - 1), k -> named_struct('kind', '{1}', 'first', {2}, 'second', {3}, 'side', {4}))".format
    free = every("free_blocks", "free", f"least({block('free_blocks')}, k)", f"greatest({block('free_blocks')}, k)",
                 f"int({block('free_blocks')} > k)")
    near = every("core_blocks", "core", block("near_blocks"), "k", 0)
    core = every("near_blocks", "core", "k", block("core_blocks"), 1)
    none = f"filter({every('1', 'free', '0', '0', '0')}, x -> false)"
    return (entries.join(special, ["label", "list"], "left")
            .withColumns({"free_blocks": F.expr("greatest(1, coalesce(free_blocks, 1))"),
                          "near_blocks": F.expr("coalesce(near_blocks, 0)"), "core_blocks": F.expr("coalesce(core_blocks, 0)")})
            .withColumn("tile", F.explode(F.expr(f"""
                case when core and near_blocks > 0 then {core} when core then {none}
                     when near and core_blocks > 0 then concat({free}, {near}) else {free} end""")))
            .select("label", "list", "vec_id", "row", "vector", "codes", "lists", "tile.*"))


def vector_groups(table: DataFrame, least: float = 0.93) -> DataFrame:
    """Per row of ``vec_id``, ``label`` and ``embedding``: its links to similar vectors and its group.

    Vectors of one label are linked from the cosine ``least`` on. Columns: ``vec_id``, ``n_links``
    (other rows linked directly), ``component_id`` (the smallest id reachable by links) and ``kept``
    (whether that is its own). Without links are rows whose id, label or vector is null, vectors
    without direction or with null or non-finite entries, and those of another length than most
    in the sample. Rows that repeat an id count as links of others, and share their group.
    """
    spark = table.sparkSession
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").alias("vector"))
    usable = rows.where("vec_id is not null and label is not null and vector is not null and size(vector) > 0")
    sample = usable.select("vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()["vector"].combine_chunks()
    sample = usable_rows(sample)[1]
    if not len(sample):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    index = fit_index(_scaled(sample), usable.count(), least)
    label = rows.schema["label"].dataType.simpleString()
    width = {"array<float>": "f4"}.get(rows.schema["vector"].dataType.simpleString(), "f8")
    entries = (usable.withColumn("row", F.monotonically_increasing_id())
               .mapInArrow(lambda batches: _enter(batches, index), f"label {label}, {ENTRY}"))
    sizes_path, links_path = new_work_dir(spark, "vector-lists"), new_work_dir(spark, "vector-links")
    (entries.groupBy("label", "list")
     .agg(F.count_if("core").alias("core"), F.count_if(~F.col("core")).alias("free"), F.count_if("near").alias("near"),
          F.min(F.expr("if(core, vec_id, null)")).alias("least")).write.parquet(sizes_path))
    sizes = spark.read.parquet(sizes_path)

    compared = _tiles(entries, sizes).groupBy("label", "list", "kind", "first", "second").applyInArrow(
        lambda tile: _compare(tile, index, width), "vec_id long, row long, n long, least long")
    cores = (entries.where("core").select("label", "list", "vec_id", "row").join(sizes.where("core > 1"), ["label", "list"])
             .select("vec_id", "row", (F.col("core") - 1).alias("n"), "least"))
    compared.unionByName(cores).write.parquet(links_path)
    links = spark.read.schema("vec_id long, row long, n long, least long").parquet(links_path)

    counts = links.groupBy("vec_id", "row").agg(F.sum("n").alias("n")).groupBy("vec_id").agg(F.max("n").alias("n"))
    groups = components_of_links(links, "vec_id", "least").withColumnRenamed("node", "vec_id")
    found = counts.join(groups, "vec_id", "left")
    return (rows.select("vec_id").join(found, "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.expr("vec_id <=> component_id")))
