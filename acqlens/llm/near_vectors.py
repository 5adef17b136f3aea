"""Link embeddings of one label that point almost the same way.

Vectors stay where they are while short binary codes are compared (see
`rotated_codes`).  Codes meet in cells: every table cuts a label's vectors into
cells by other signs of their codes, with as many tables as it takes for linked
vectors to share a cell.  Only vectors whose codes leave a link possible are
fetched, and only there is the exact cosine computed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.llm.components import connected_components
from acqlens.llm.rotated_codes import Codes
from acqlens.llm.stored import store
from acqlens.llm.vectors import is_complete, matrix, read_embeddings
from acqlens.operators.skew import many_to_one_join

COSINE = 0.98
MISSED = 1e-6  # chance that a pair at exactly COSINE shares no cell
CELL = 4_096  # vectors in a cell, on average at most
BLOCK = 8_192  # vectors of a larger cell that one task compares with as many others
TILE = 2_048

PLACE = ["label", "nth", "cell", "low", "high"]  # where a block of a cell meets another
_PLACE_SCHEMA = "label long, nth int, cell long, low int, high int"


@dataclass(frozen=True)
class Search:
    """Cells for a label of a given size: `bits` signs name a cell, in each of `tables` tables."""

    cosine: float
    codes: Codes
    bits: int
    tables: int

    @classmethod
    def plan(cls, cosine: float, length: int, most_rows: int, cell: int = CELL) -> Search:
        bits = max(0, math.ceil(math.log2(max(most_rows, 1) / cell)))
        together = (1 - math.acos(cosine) / math.pi) ** bits
        tables = 1 if not bits else math.ceil(math.log(MISSED) / math.log1p(-together))
        return cls(cosine, Codes.with_bits(length, bits * tables), bits, tables)

    def keys(self, signs: np.ndarray) -> np.ndarray:
        return self.codes.keys(signs, self.tables, self.bits)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Vectors at length 1 in double precision, none of them zero, however large or small."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _bytes(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)


def _distinct_vectors(rows: DataFrame, search: Search) -> DataFrame:
    """Each vector of a label once, with its copies, smallest id, code and cells; stored."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signs, factors = search.codes.encode(unit_vectors(matrix(batch.column("embedding"))))
            held = {name: batch.column(name) for name in batch.schema.names}
            held["signs"] = pa.array([row.tobytes() for row in signs])
            held["factors"] = pa.array(factors.tolist(), pa.list_(pa.float64()))
            held["cells"] = pa.array(search.keys(signs).tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(held)

    points = (
        rows.where(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.first("label").alias("label"),
            F.first("embedding").alias("embedding"),
            F.min("vec_id").alias("first_id"),
            F.count(F.lit(1)).alias("copies"),
        )
    )
    coded = points.mapInArrow(
        encode,
        "digest struct<one: long, two: long>, label long, embedding array<double>, first_id long, copies long, "
        "signs binary, factors array<double>, cells array<long>",
    )
    return store(coded.withColumn("point", F.monotonically_increasing_id()), "vectors")


def _meetings(points: DataFrame, block: int) -> DataFrame:
    """Each point once per table and block of its cell that it must be compared with.

    Rows of one PLACE belong together.  Most cells are one block.  A larger
    cell is cut into blocks by hash, and every two blocks meet somewhere, so no
    task gets more than two blocks, however many vectors share a cell.
    """
    placed = points.select("label", "point", "signs", "factors", F.posexplode("cells").alias("nth", "cell"))
    large = store(
        placed.groupBy("label", "nth", "cell")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > block)
        .select("label", "nth", "cell", F.ceil(F.col("rows") / block).cast("int").alias("blocks")),
        "large-cells",
    )
    blocks = F.coalesce(F.col("blocks"), F.lit(1))
    return (
        placed.join(large, ["label", "nth", "cell"], "left")
        .withColumn("mine", F.pmod(F.xxhash64("point"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("mine", "other"))
        .withColumn("high", F.greatest("mine", "other"))
        .drop("blocks", "other")
    )


def _tiles(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, columns and open pairs of all tiles in which two blocks are compared."""
    mine = table["mine"].to_numpy()
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    left, right = np.flatnonzero(mine == low), np.flatnonzero(mine == high)
    for i in range(0, len(left), TILE):
        for j in range(i if low == high else 0, len(right), TILE):
            a, b = left[i : i + TILE], right[j : j + TILE]
            yield a, b, (a[:, None] < b) if low == high else np.ones((len(a), len(b)), bool)


def _first_met(keys: np.ndarray, nth: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs share no cell of an earlier table, where they were compared already."""
    new = np.ones((len(a), len(b)), bool)
    for earlier in range(nth):
        new &= keys[a, earlier][:, None] != keys[b, earlier]
    return new


def _possible_links(meetings: DataFrame, search: Search) -> DataFrame:
    """Points that may have a link where they meet, going by their codes alone."""

    def look(table: pa.Table) -> pa.Table:
        signs = _bytes(table["signs"])
        keys, nth = search.keys(signs), table["nth"][0].as_py()
        said, errors = search.codes.decode(signs, matrix(table["factors"].combine_chunks()))
        hit = np.zeros(len(signs), bool)
        for a, b, open_pairs in _tiles(table):
            near = search.codes.may_reach(search.cosine, (said[a], errors[a]), (said[b], errors[b])) & open_pairs
            if near.any():
                near &= _first_met(keys, nth, a, b)
                hit[a] |= near.any(axis=1)
                hit[b] |= near.any(axis=0)
        return table.select([*PLACE, "mine", "point"]).filter(pa.array(hit))

    return meetings.groupBy(*PLACE).applyInArrow(look, f"{_PLACE_SCHEMA}, mine int, point long")


def _smallest_linked(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of `size` points the smallest one that links from a to b lead to."""
    name = np.arange(size)
    while True:
        low = np.minimum(name[a], name[b])
        new = name.copy()
        for end in (a, b):
            np.minimum.at(new, end, low)
            np.minimum.at(new, name[end], low)
        new = new[new]
        if (new == name).all():
            return name
        name = new


def _exact_links(places: DataFrame, search: Search) -> DataFrame:
    """Links of each point where it meets others, and one point that they lead to.

    A crowd of near-copies thus yields a row per point, not one per pair.
    """

    def compare(table: pa.Table) -> pa.Table:
        keys, nth = search.keys(_bytes(table["signs"])), table["nth"][0].as_py()
        unit = unit_vectors(matrix(table["embedding"].combine_chunks()))
        copies, point = table["copies"].to_numpy(), table["point"].to_numpy()
        parts = []
        for a, b, open_pairs in _tiles(table):
            near = (unit[a] @ unit[b].T >= search.cosine) & open_pairs
            if not near.any():
                continue
            near &= _first_met(keys, nth, a, b)
            i, j = np.nonzero(near)
            root = _smallest_linked(len(table), a[i], b[j])
            for mine, links in ((a, near @ copies[b]), (b, copies[a] @ near)):
                linked = links > 0
                parts.append((point[mine[linked]], links[linked], point[root[mine[linked]]]))
        columns = [np.concatenate(column) for column in zip(*parts, strict=True)] or [np.empty(0, np.int64)] * 3
        return pa.table(columns, ["point", "links", "root"])

    return places.groupBy(*PLACE).applyInArrow(compare, "point long, links long, root long")


def link_vectors(embeddings: DataFrame, cosine: float = COSINE, cell: int = CELL, block: int = BLOCK) -> DataFrame:
    """Find all pairs of one label with at least that cosine, and what they join together.

    Returns vec_id, n_links (other rows linked directly), component_id (the
    smallest id that links lead to) and kept (whether that is the row's own
    id), one row per input row.

    A vector links with nothing if it, its label or one of its entries is
    missing, if it is all zeros or has an infinite entry, or if its length is
    not that of most vectors.  Equal vectors of a label are linked, repeated
    rows among them; they are compared with others only once.  An empty table
    gives an empty result.  Columns other than vec_id, embedding and label are
    not read.

    Every link found is exact.  A pair can be missed, with a chance of about
    one in a million if it just reaches `cosine` and less the closer it is.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & is_complete(vector) & F.exists(vector, lambda c: c != 0)
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        vector.alias("embedding"),
        F.when(usable, F.size(vector)).alias("length"),
    )
    sizes = store(rows.where("length > 0").groupBy("label", "length").agg(F.count(F.lit(1)).alias("rows")), "sizes")
    length = sizes.groupBy("length").agg(F.sum("rows").alias("rows")).agg(F.max(F.struct("rows", "length"))["length"])
    length = length.first()[0] or 1
    most_rows = sizes.where(F.col("length") == length).agg(F.max("rows")).first()[0] or 0
    search = Search.plan(cosine, length, most_rows, cell)

    # Two chains of 64-bit hashes with different starts tell vectors apart.
    digest = F.struct(
        F.xxhash64("label", "embedding").alias("one"), F.xxhash64(F.lit(1), "label", "embedding").alias("two")
    )
    rows = rows.withColumn("digest", F.when(F.col("length") == length, digest))
    points = _distinct_vectors(rows, search)
    places = store(_possible_links(_meetings(points, block), search), "possible-links")
    fetched = places.join(points.select("point", "signs", "embedding", "copies"), "point")
    links = store(_exact_links(fetched, search), "links")

    facts = _joined(points, links)
    told = many_to_one_join(rows.select("vec_id", "digest"), facts, "digest", "left", ["vec_id"])
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return told.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _joined(points: DataFrame, links: DataFrame) -> DataFrame:
    """n_links and component_id of each vector that has copies or links."""
    names = connected_components(links.select(F.col("point").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("point").agg(F.sum("links").alias("links"))
    known = (
        points.select("point", "digest", "first_id", "copies")
        .join(counts, "point", "left")
        .where((F.col("copies") > 1) | F.col("links").isNotNull())
        .join(names.withColumnRenamed("node", "point"), "point", "left")
        .withColumn("component", F.coalesce("component", "point"))
    )
    known = store(known, "linked-vectors")
    first = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return many_to_one_join(known, first, "component", "inner", ["point"]).select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings of one label are near-copies of each other."""
    return link_vectors(read_embeddings(spark, folder))
