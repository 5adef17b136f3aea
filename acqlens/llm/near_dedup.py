"""Find near-copies by a Hamming join over MinHash signatures.

Each document is a set of word shingles, and its signature holds 40 MinHash
values of 16 bits.  The more two sets overlap, the fewer values differ.  A
signature is split into 10 chunks of 4 values; if two signatures differ in at
most 19 values, some chunk differs in at most one.  Leaving out each value of
each chunk in turn gives 40 keys, and any such pair shares one of them.  Pairs
at the similarity limit of 0.8 miss all keys with a chance of 4 in 10^8.

Sharing a key is a weak hint, and in a large corpus keys chain most documents
together.  So documents are first gathered in neighbourhoods: each joins the
first document of each of its keys, and one drawn from each, if their signatures
allow for a link.  Inside a neighbourhood all full sets are compared, two blocks
of documents at a time, without listing pairs.  Pairs of different neighbourhoods
are few.  They are listed if they share a key and their signatures agree in
enough values, and compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acqlens.llm.batches import text_slices
from acqlens.llm.components import connected_components
from acqlens.llm.shingles import WIDTH, WordHashes, min_hashes, shingle_sets
from acqlens.llm.stored import store
from acqlens.llm.text import read_documents, whole_text

CHUNKS = 10
CHUNK_VALUES = 4
SIMILAR_PERCENT = 80
BLOCK = 500  # documents of a neighbourhood that one task compares with as many others, at most about
BLOCK_SHINGLES = 500_000  # and the shingles that they have together
_COLUMNS = 4_096  # shingles whose holders are compared in one product
_MISSED = 1e-8  # chance that a pair at the limit is left out for its signatures
_NIBBLES = 16  # values in one number of a sketch, four bits of each
_LOW_BITS = 0x1111111111111111


@lru_cache(maxsize=1)
def _hashes() -> WordHashes:
    return WordHashes()


def _signer(width: int):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            shingles, counts = shingle_sets(batch.column("text").to_pylist(), _hashes(), width)
            ends = np.cumsum(counts)
            digests = [
                xxhash.xxh3_128_digest(shingles[a:b].tobytes())
                for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)
            ]
            values = min_hashes(shingles, counts, CHUNKS * CHUNK_VALUES).astype(np.int32)
            offsets = np.arange(len(counts) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel())),
                ],
                names=["doc_id", "n_shingles", "digest", "signature"],
            )

    return sign


def _keys() -> Column:
    """The values of each chunk but one, with the places they come from."""
    places = [
        [chunk * CHUNK_VALUES + i for i in range(CHUNK_VALUES) if i != left_out]
        for chunk in range(CHUNKS)
        for left_out in range(CHUNK_VALUES)
    ]
    return F.array(*[F.xxhash64(F.lit(k), *[F.col("signature")[p] for p in at]) for k, at in enumerate(places)])


def _sketch() -> Column:
    """Four bits of each value of a signature, packed into a few numbers."""
    places = range(CHUNKS * CHUNK_VALUES)
    words = [places[at : at + _NIBBLES] for at in range(0, len(places), _NIBBLES)]
    nibble = [F.shiftleft((F.col("signature")[p].bitwiseAND(15)).cast("long"), 4 * (p % _NIBBLES)) for p in places]
    return F.struct(
        *[reduce(Column.bitwiseOR, [nibble[p] for p in word]).alias(f"w{k}") for k, word in enumerate(words)]
    )


def _differing(a: str, b: str) -> Column:
    """Number of values that two sketches surely differ in."""
    counts = []
    for k in range(-(-CHUNKS * CHUNK_VALUES // _NIBBLES)):
        bits = F.col(f"{a}.w{k}").bitwiseXOR(F.col(f"{b}.w{k}"))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        counts.append(F.bit_count(bits.bitwiseAND(F.lit(_LOW_BITS))))
    return reduce(Column.__add__, counts)


def _most_differing(percent: int) -> int:
    """How many values may differ before a pair at the limit is as good as ruled out."""
    values, apart = CHUNKS * CHUNK_VALUES, 1 - percent / 100
    chance, most = 0.0, values
    while most and (chance := chance + comb(values, most) * apart**most * (1 - apart) ** (values - most)) < _MISSED:
        most -= 1
    return most


def _may_be_similar(percent: int) -> Column:
    """Whether sizes and sketches of the nodes a and b allow for similar sets."""
    least, most = F.least("a_shingles", "b_shingles"), F.greatest("a_shingles", "b_shingles")
    return (100 * least >= percent * most) & (_differing("a_sketch", "b_sketch") <= _most_differing(percent))


def _side(member: str, name: str) -> list[Column]:
    """The parts of a member, a struct of node, size and sketch, as columns of their own."""
    parts = {"node": name, "n_shingles": f"{name}_shingles", "sketch": f"{name}_sketch"}
    return [F.col(f"{member}.{part}").alias(column) for part, column in parts.items()]


def _blocks(shingles: str) -> Column:
    """Number of blocks for a group of documents."""
    return F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum(shingles) / BLOCK_SHINGLES)).cast("int")


def _comparer(percent: int, width: int):
    def compare(rows: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        """The pairs whose texts are similar; an id may have several texts."""
        shingles, counts = shingle_sets(rows["text"].tolist(), _hashes(), width)
        sets: dict[int, list[np.ndarray]] = {}
        for node, own in zip(rows["node"].tolist(), np.split(shingles, np.cumsum(counts)[:-1]), strict=True):
            sets.setdefault(node, []).append(own)
        links = [
            (a, b)
            for a, b in zip(pairs["a"].tolist(), pairs["b"].tolist(), strict=True)
            if any(_similar(one, other, percent) for one in sets[a] for other in sets[b])
        ]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return compare


def _similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    values = np.concatenate([one, other])
    values.sort(kind="stable")
    common = int(np.count_nonzero(values[1:] == values[:-1]))
    return common > 0 and 100 * common >= percent * (len(values) - common)


def _common(shingles: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each set of `left` has in common with each of `right`."""
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    new = np.r_[True, shingles[1:] != shingles[:-1]]
    alone = new & np.r_[new[1:], True]
    column, owner = np.cumsum(new & ~alone)[~alone] - 1, owner[~alone]
    common = np.zeros((len(left), len(right)), np.float32)
    starts = range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS)
    for start in starts:
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        holds = np.zeros((len(counts), int(column[b - 1]) + 1 - start), np.float32)
        holds[owner[a:b], column[a:b] - start] = 1
        common += holds[left] @ holds[right].T
    return common.astype(np.int64)


def _joining(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all that the square matrix `linked` joins, one less than there are members."""
    waiting = linked.any(axis=1)
    links = []
    for start in np.flatnonzero(waiting).tolist():
        reached = [start] if waiting[start] else []
        waiting[start] = False
        while reached:
            at = reached.pop()
            found = np.flatnonzero(linked[at] & waiting).tolist()
            waiting[found] = False
            links += [(at, other) for other in found]
            reached += found
    return links


def _block_linker(percent: int, width: int):
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        """Links that join the similar texts of each two blocks; an id may have several texts."""
        links: list[tuple[int, int]] = []
        for (_, low, high), both in rows.groupby(["home", "low", "high"], sort=False):
            both = both.drop_duplicates(["node", "text"])
            if len(both) < 2:
                continue
            shingles, counts = shingle_sets(both["text"].tolist(), _hashes(), width)
            block, node = both["block"].to_numpy(), both["node"].to_numpy()
            left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
            common = _common(shingles, counts, left, right)
            either = counts[left][:, None] + counts[right][None, :] - common
            linked = np.zeros((len(both), len(both)), bool)
            linked[np.ix_(left, right)] = (common > 0) & (100 * common >= percent * either)
            linked |= linked.T | (node[:, None] == node[None, :])
            links += [(node[a], node[b]) for a, b in _joining(linked) if node[a] != node[b]]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return link


def _places(sets: DataFrame, shared: DataFrame, near: DataFrame) -> DataFrame:
    """Each node's neighbourhood, and its block there.

    `listed` tells whether the neighbourhood is so loose that listing the pairs
    that share a key takes less than moving each text to all blocks.
    """
    homes = store(connected_components(near).withColumnRenamed("component", "home"), "near-homes")
    sizes = homes.join(sets.select("node", "n_shingles"), "node").groupBy("home").agg(
        F.count(F.lit(1)).alias("members"), _blocks("n_shingles").alias("blocks")
    )
    sharing = (
        shared.join(homes, "node").groupBy("home", "key").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("home").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("pairs"))
    )
    listed = F.col("members") * (F.col("blocks") - 1) > F.coalesce("pairs", F.lit(0))
    sizes = sizes.join(sharing, "home", "left").select("home", "blocks", listed.alias("listed"))
    return homes.join(sizes, "home").select(
        "node", "home", "blocks", F.pmod(F.xxhash64(F.lit(2), "node"), "blocks").cast("int").alias("block"), "listed"
    )


def _linked_inside(rows: DataFrame, sets: DataFrame, places: DataFrame, percent: int, width: int) -> DataFrame:
    """Links that join the similar documents of each neighbourhood, from comparing all its blocks."""
    meeting = places.where("NOT listed").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meeting = meeting.select(
        "node", "home", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    lengths = sets.groupBy("node").agg(F.sum("n_shingles").alias("n_shingles"))
    groups = meeting.join(lengths, "node").agg(_blocks("n_shingles")).first()[0] or 1
    meeting = meeting.withColumn("at", F.pmod(F.xxhash64("home", "low", "high"), F.lit(groups)))
    texts = rows.withColumnRenamed("doc_id", "node").join(meeting.hint("merge"), "node")
    return texts.groupBy("at").applyInPandas(_block_linker(percent, width), "a long, b long")


def _confirmed(rows: DataFrame, pairs: DataFrame, places: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar."""
    groups = pairs.agg(_blocks("b_shingles")).first()[0] or 1
    for end in ("a", "b"):
        place = places.select(F.col("node").alias(end), F.xxhash64("home", "block").alias(f"{end}_place"))
        pairs = pairs.join(place.hint("merge"), end, "left")
    spot = [F.coalesce(f"{end}_place", F.xxhash64(end)) for end in ("a", "b")]
    placed = store(pairs.select("a", "b", F.pmod(F.xxhash64(*spot), F.lit(groups)).alias("group")), "near-placed")
    at = F.col("group").alias("at")
    wanted = placed.select(at, F.col("a").alias("node")).union(placed.select(at, "b")).distinct()
    texts = rows.withColumnRenamed("doc_id", "node").join(wanted.hint("merge"), "node")
    return texts.groupBy("at").cogroup(placed.groupBy("group")).applyInPandas(
        _comparer(percent, width), "a long, b long"
    )


def _similar_pairs(rows: DataFrame, sets: DataFrame, percent: int, width: int) -> DataFrame:
    """Links that join all similar documents, each confirmed on full sets."""
    # Sizes and sketches travel with the keys, so that pairs are ruled out where they are found.
    member = F.struct("node", "n_shingles", "sketch")
    keyed = sets.select(member.alias("member"), F.explode(_keys()).alias("key"))
    alike = Window.partitionBy("key")
    shared = keyed.select(
        "member", "key", F.min("member").over(alike).alias("first"), F.max("member.node").over(alike).alias("last"),
        F.min_by("member", F.xxhash64("key", "member.node")).over(alike).alias("drawn"),
    )
    shared = shared.where("first.node < last").drop("last").withColumn("node", F.col("member.node"))
    shared = store(shared, "near-keys")
    near = (
        shared.select("member", F.explode(F.array("first", "drawn")).alias("other"))
        .select(*_side("other", "a"), *_side("member", "b"))
        .where((F.col("a") != F.col("b")) & _may_be_similar(percent))
        .select("a", "b").distinct()
    )
    near = store(near, "near-pairs")
    places = store(_places(sets, shared, near).distinct(), "near-places")
    links = store(_linked_inside(rows, sets, places, percent, width), "near-links")
    apart = places.where("NOT listed").select("node", "home")
    inside = shared.select("key", "node", "member").join(apart, "node", "left")
    inside = inside.withColumn("home", F.coalesce("home", "node"))
    mixed = inside.groupBy("key").agg(F.min("home").alias("low"), F.max("home").alias("high")).where("low < high")
    members = inside.join(mixed.select("key"), "key", "left_semi")
    a = members.select("key", F.col("home").alias("a_home"), *_side("member", "a"))
    b = members.select("key", F.col("home").alias("b_home"), *_side("member", "b"))
    pairs = (
        a.join(b.hint("merge"), "key")
        .where((F.col("a") < F.col("b")) & (F.col("a_home") != F.col("b_home")) & _may_be_similar(percent))
        .select("a", "b", "b_shingles").distinct()
    )
    return links.union(_confirmed(rows, store(pairs, "near-apart"), places, percent, width))


def label_near_copies(docs: DataFrame, percent: int = SIMILAR_PERCENT, width: int = WIDTH) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Two documents are linked if their sets share at least `percent` of their
    union.  Returns doc_id, n_shingles, component_id (the smallest id that can
    be reached over links) and kept (whether that is the document's own), one
    row per input row.

    Equal sets are one node, named by its smallest id, so copies cost no
    comparisons.  Texts that are NULL or have no words are linked with nothing.
    Rows without an id take part only through copies that have one.  Rows that
    repeat an id are one document.  Other columns are not read; an empty table
    gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    signed = store(
        rows.mapInArrow(_signer(width), "doc_id long, n_shingles long, digest binary, signature array<int>"),
        "signatures",
    )
    sets = (
        signed.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            F.any_value("signature").alias("signature"),
            F.any_value("n_shingles").alias("n_shingles"),
        )
        .where("node IS NOT NULL")
    )
    sets = store(sets.withColumn("sketch", _sketch()), "near-sets")
    groups = connected_components(_similar_pairs(rows, sets, percent, width))
    named = sets.select("digest", "node").join(groups, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("named")
    )
    return (
        signed.join(named, "digest", "left")
        .withColumn("component_id", F.coalesce("named", "doc_id"))
        .select(
            "doc_id",
            "n_shingles",
            "component_id",
            F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def keep_one_of_each(docs: DataFrame, percent: int = SIMILAR_PERCENT, width: int = WIDTH) -> DataFrame:
    """The documents that `label_near_copies` keeps, with all their columns; rows without an id stay."""
    dropped = label_near_copies(docs, percent, width).where("NOT kept AND doc_id IS NOT NULL")
    dropped = dropped.select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the corpus are near-copies of each other, and which one stays."""
    return label_near_copies(read_documents(spark, folder))
