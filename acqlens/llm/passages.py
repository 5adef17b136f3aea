"""Remove passages that an earlier document already has, to the byte.

Anchors (see `anchors`) send equal stretches of text to the same shard.  A first
exchange carries only hashes and finds the anchors that several documents have.
The text around those is then sent to shards, where its suffixes are sorted by
induction and repeated stretches are found.  Exchanges spill to disk, and the
number of shards follows the amount of text, so each fits in a task's memory.

An anchor that very many records share would still fill one shard.  Stretches
around such anchors stay with their texts: each shard of texts names the
smallest document it has for every distinct stretch, these are compared over all
shards, and what came earlier elsewhere is sent back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.llm.anchors import LENGTH, Anchors, find_anchors, repeated_stretches, stretch_keys
from acqlens.llm.batches import SLICE_BYTES, gather_runs, text_slices
from acqlens.llm.suffixes import covered
from acqlens.llm.text import read_documents, whole_text

SHARD_BYTES = 8_000_000  # text per shard, about
FREQUENT = 100_000  # records of one anchor, about, from which they are not gathered in one shard
_SAMPLED = 1_000  # records that a sample has of an anchor with FREQUENT ones, about
_BLOCK = 4_000  # bytes that are sampled together
_LAST = np.int64(2**63 - 1)  # stands for a missing id

# Several records of numbers in one binary value, so that Spark moves few rows.
_ANCHOR = np.dtype([("hash", "<u4"), ("row", "<i8"), ("place", "<i8"), ("low", "u1"), ("high", "u1")])
_PLACE = np.dtype([("row", "<i8"), ("place", "<i8"), ("low", "u1"), ("high", "u1")])
_PIECE = np.dtype([("row", "<i8"), ("doc", "<i8"), ("place", "<i8"), ("low", "u1"), ("high", "u1")])
_SPAN = np.dtype([("row", "<i8"), ("start", "<i8"), ("end", "<i8")])
_PER_TEXT = ("row", "doc")
# A stretch in a shard of texts (home): its smallest document there, and whether others there have it too.
_HOLDER = np.dtype([("one", "<u8"), ("two", "<u8"), ("doc", "<i8"), ("several", "?"), ("home", "<i4")])


def _planes(values: np.ndarray) -> bytes:
    """First all lowest bytes, then the next; the higher ones compress to nothing."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _pack(records: np.ndarray) -> bytes:
    """Column by column; what is the same for a whole text stands once for each run of its records."""
    first = np.ones(len(records), bool)
    first[1:] = records["row"][1:] != records["row"][:-1]
    columns = (_planes(records[name][first] if name in _PER_TEXT else records[name]) for name in records.dtype.names)
    return zstandard.compress(b"".join([len(records).to_bytes(8, "little"), first.tobytes(), *columns]))


def _unpack(values: Iterable[bytes], kind: np.dtype) -> np.ndarray:
    parts = []
    for value in map(zstandard.decompress, values):
        size = int.from_bytes(value[:8], "little")
        part, at = np.empty(size, kind), 8 + size
        run = np.cumsum(np.frombuffer(value, np.uint8, size, 8), dtype=np.int64) - 1
        for name in kind.names:
            count, width = run[-1] + 1 if name in _PER_TEXT else size, kind[name].itemsize
            planes = np.frombuffer(value, np.uint8, width * count, at).reshape(width, -1)
            column = np.ascontiguousarray(planes.T).view(kind[name]).ravel()
            part[name] = column[run] if name in _PER_TEXT else column
            at += planes.size
        parts.append(part)
    return np.concatenate(parts) if parts else np.empty(0, kind)


def _split(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The shards that occur, each with the places of its records."""
    order = np.argsort(shard, kind="stable")
    first = np.flatnonzero(np.diff(shard[order])) + 1
    for part in np.split(order, first) if len(order) else []:
        yield int(shard[part[0]]), part


def _frame(parts: Iterable[tuple[int, bytes]]) -> pd.DataFrame:
    parts = list(parts)
    return pd.DataFrame({"shard": [s for s, _ in parts], "records": [r for _, r in parts]})


def _record(kind: np.dtype, **columns: np.ndarray) -> np.ndarray:
    out = np.empty(len(next(iter(columns.values()))), kind)
    for name, values in columns.items():
        out[name] = values
    return out


def _sampled_anchors(share: float):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            raw = "".join(batch.column("text").to_pylist()).encode()
            chance = np.random.default_rng(batch.column("row")[0].as_py() % 2**63)
            chosen = np.flatnonzero(chance.random(-(-len(raw) // _BLOCK)) < share) * _BLOCK
            blocks = [raw[at : at + _BLOCK] for at in chosen.tolist()]
            found = find_anchors(b"".join(blocks), np.fromiter(map(len, blocks), np.int64, len(blocks)))
            hashes, counts = np.unique(found.hash, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], names=["hash", "n"])

    return count


def frequent_anchors(rows: DataFrame, most: int = FREQUENT) -> np.ndarray:
    """Hashes of the anchors with more than about `most` records, estimated from a sample.

    Which ones are found decides only where their text is compared, not the
    result.  There is at most one for each `most` / 2 records of the input.
    """
    share = min(1.0, _SAMPLED / most)
    counts = rows.mapInArrow(_sampled_anchors(share), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") > share * most / 2).select("hash").collect()
    return np.sort(np.array([r.hash for r in found], np.int64).view(np.uint64))


def _anchor_hashes(shards: int, frequent: np.ndarray):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [t.encode() for t in batch.column("text").to_pylist()]
            found = find_anchors(b"".join(texts), np.fromiter(map(len, texts), np.int64, len(texts)))
            if len(frequent):
                rare = ~np.isin(found.hash, frequent)
                found = Anchors(found.hash[rare], found.text[rare], found.place[rare], found.low[rare], found.high[rare])
            row = batch.column("row").to_numpy()[found.text]
            shard = (found.hash % np.uint64(shards)).astype(np.int64)
            # A shard has few enough anchors for half a hash; a chance match costs only a comparison.
            short = found.hash >> np.uint64(32)
            records = _record(_ANCHOR, hash=short, row=row, place=found.place, low=found.low, high=found.high)
            parts = [(s, _pack(records[at])) for s, at in _split(shard)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([s for s, _ in parts], pa.int32()), pa.array([p for _, p in parts], pa.binary())],
                names=["shard", "records"],
            )

    return find


def _shared_anchors(shards: int):
    def select(rows: pd.DataFrame) -> pd.DataFrame:
        """Anchors that at least two documents have, by the shard of their text."""
        records = _unpack(rows["records"], _ANCHOR)
        records = records[np.argsort(records["hash"], kind="stable")]
        first = np.flatnonzero(np.r_[True, records["hash"][1:] != records["hash"][:-1]])
        sizes = np.diff(np.r_[first, len(records)])
        several = np.minimum.reduceat(records["row"], first) < np.maximum.reduceat(records["row"], first)
        records = records[np.repeat(several, sizes)]
        records = records[np.argsort(records["row"], kind="stable")]
        places = _record(_PLACE, **{name: records[name] for name in _PLACE.names})
        return _frame((s, _pack(places[at])) for s, at in _split(places["row"] % shards))

    return select


def _pieces(shards: int):
    def cut(texts: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """The text around shared anchors, by the shard of the anchor."""
        places = _unpack(rows["records"], _PLACE)
        if not len(places) or not len(texts):
            return pd.DataFrame([], columns=["shard", "records", "text"])
        places = places[np.lexsort((places["place"], places["row"]))]
        raw = [t.encode() for t in texts["text"]]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        keys = texts["row"].to_numpy()
        by_key = np.argsort(keys, kind="stable")
        text = by_key[np.searchsorted(keys, places["row"], sorter=by_key)]
        joined = np.frombuffer(b"".join(raw) + bytes(8), np.uint8)
        high, low = places["high"].astype(np.int64), places["low"].astype(np.int64)
        anchor = (np.cumsum(sizes) - sizes)[text] + places["place"]
        squeeze = zstandard.ZstdCompressor(level=9).compress  # far smaller than Spark's own compression of text
        seed = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))[anchor] * np.uint64(0x9E3779B97F4A7C15)
        records = _record(
            _PIECE, row=places["row"], doc=texts["doc"].to_numpy()[text], place=places["place"], low=low, high=high
        )
        parts = [
            (s, _pack(records[at]), squeeze(joined[gather_runs((anchor - high)[at], (high - low)[at] + LENGTH)].tobytes()))
            for s, at in _split(((seed >> np.uint64(20)) % np.uint64(shards)).astype(np.int64))
        ]
        return pd.DataFrame(parts, columns=["shard", "records", "text"])

    return cut


def _repeats(shards: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Spans to remove, by the shard of their text."""
        pieces = _unpack(rows["records"], _PIECE)
        raw = np.frombuffer(b"".join(map(zstandard.ZstdDecompressor().decompress, rows["text"])), np.uint8)
        high, low = pieces["high"].astype(np.int64), pieces["low"].astype(np.int64)
        sizes = high - low + LENGTH
        anchor = np.cumsum(sizes) - sizes + high
        nearest, furthest = repeated_stretches(raw, anchor, low, high, pieces["doc"])
        found = np.flatnonzero(furthest >= 0)
        found = found[np.argsort(pieces["row"][found], kind="stable")]
        spans = _record(
            _SPAN,
            row=pieces["row"][found],
            start=pieces["place"][found] - furthest[found],
            end=pieces["place"][found] - nearest[found] + LENGTH,
        )
        return _frame((s, _pack(spans[at])) for s, at in _split(spans["row"] % shards))

    return compare


def _frequent_stretches(
    texts: pd.DataFrame, frequent: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Stretches around frequent anchors, some texts at a time: the text's number, the start and the key."""
    raw = [t.encode() for t in texts["text"]]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    slices = np.cumsum(sizes) // SLICE_BYTES
    for part in np.split(np.arange(len(raw)), np.flatnonzero(np.diff(slices)) + 1):
        joined = b"".join(raw[i] for i in part)
        found = find_anchors(joined, sizes[part])
        at = np.flatnonzero(np.isin(found.hash, frequent))
        if len(at):
            count = found.high[at] - found.low[at] + 1
            start, text = gather_runs(found.place[at] - found.high[at], count), np.repeat(found.text[at], count)
            before = np.cumsum(sizes[part]) - sizes[part]
            yield part[text], start, *stretch_keys(joined, before[text] + start)


def _by_stretch(holders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Holders in order of stretch and document, and where each stretch begins."""
    holders = holders[np.lexsort((holders["doc"], holders["two"], holders["one"]))]
    opens = np.ones(len(holders), bool)
    opens[1:] = (holders["one"][1:] != holders["one"][:-1]) | (holders["two"][1:] != holders["two"][:-1])
    return holders, np.flatnonzero(opens)


def _unite(holders: np.ndarray) -> np.ndarray:
    """One holder for each stretch."""
    holders, first = _by_stretch(holders)
    if not len(holders):
        return holders
    last = np.r_[first[1:], len(holders)] - 1
    several = np.logical_or.reduceat(holders["several"], first) | (holders["doc"][last] > holders["doc"][first])
    holders = holders[first]
    holders["several"] = several
    return holders


def _holders(shards: int, frequent: np.ndarray):
    def find(texts: pd.DataFrame) -> pd.DataFrame:
        """The smallest document here for each stretch around a frequent anchor, by the shard of the stretch."""
        doc, home = texts["doc"].to_numpy(), np.int32(texts["shard"].iloc[0])
        parts = [np.empty(0, _HOLDER)]
        for text, _, one, two in _frequent_stretches(texts, frequent):
            parts.append(_unite(_record(_HOLDER, one=one, two=two, doc=doc[text], several=False, home=home)))
        holders = _unite(np.concatenate(parts))
        shard = (holders["one"] % np.uint64(shards)).astype(np.int64)
        return _frame((s, holders[at].tobytes()) for s, at in _split(shard))

    return find


def _earlier(rows: pd.DataFrame) -> pd.DataFrame:
    """The smallest document of each stretch, for the shards of texts where a later one has it."""
    holders, first = _by_stretch(np.frombuffer(b"".join(rows["records"]), _HOLDER))
    smallest = np.repeat(holders["doc"][first], np.diff(np.r_[first, len(holders)]))
    later = holders["several"] | (holders["doc"] > smallest)
    holders["doc"] = smallest
    holders = holders[later]
    return _frame((s, holders[at].tobytes()) for s, at in _split(holders["home"]))


def _frequent_repeats(shards: int, frequent: np.ndarray):
    def compare(texts: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """Spans to remove around frequent anchors, by the shard of their text."""
        if not len(rows):
            return _frame([])
        known = np.frombuffer(b"".join(rows["records"]), _HOLDER)
        known = known[np.argsort(known["one"])]
        doc, row = texts["doc"].to_numpy(), texts["row"].to_numpy()
        parts = [np.empty(0, _SPAN)]
        for text, start, one, two in _frequent_stretches(texts, frequent):
            held = known[np.minimum(np.searchsorted(known["one"], one), len(known) - 1)]
            hit = (held["one"] == one) & (held["two"] == two) & (doc[text] > held["doc"])
            text, start = text[hit], start[hit]
            if len(text):
                opens = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (start[1:] != start[:-1] + 1)])
                last = np.r_[opens[1:], len(text)] - 1
                parts.append(_record(_SPAN, row=row[text[opens]], start=start[opens], end=start[last] + LENGTH))
        spans = np.concatenate(parts)
        spans = spans[np.argsort(spans["row"], kind="stable")]
        return _frame((s, _pack(spans[at])) for s, at in _split(spans["row"] % shards))

    return compare


def _trim(texts: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """Unite each text's spans and take them out."""
    spans = _unpack(rows["records"], _SPAN)
    spans = spans[np.argsort(spans["row"], kind="stable")]
    out = []
    for row, doc, text in zip(texts["row"], texts["doc"], texts["text"], strict=True):
        first, last = (np.searchsorted(spans["row"], row, side=side) for side in ("left", "right"))
        raw = text.encode()
        kept, gone, runs = raw, 0, 0
        if last > first:
            own = spans[first:last]
            hidden = covered(own["start"], own["end"] - own["start"], len(raw))
            kept = np.frombuffer(raw, np.uint8)[~hidden].tobytes()
            gone, runs = int(hidden.sum()), int(hidden[0]) + int(np.sum(hidden[1:] & ~hidden[:-1]))
        out.append((doc, len(raw), gone, runs, kept))
    return pd.DataFrame(out, columns=["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_passages(
    docs: DataFrame, shard_bytes: int = SHARD_BYTES, frequent_from: int = FREQUENT
) -> DataFrame:
    """Take out each byte that lies in a 50-byte stretch that an earlier document has.

    Documents are in order of their ids, and stretches are judged on the texts
    as they came.  Returns doc_id, n_bytes, n_removed, n_spans (runs of removed
    bytes) and kept (the bytes that stay), one row per input row.

    NULL texts are empty.  Rows without an id come last, and don't repeat each
    other; nor do rows with the same id.  Other columns are not read; an empty
    table gives an empty result.
    """
    text = whole_text()
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = total // shard_bytes + 8
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_LAST))).alias("doc"),
        F.xxhash64(F.col("doc_id"), text).alias("row"),
        text.alias("text"),
    )
    texts = rows.withColumn("shard", F.pmod("row", F.lit(shards)).cast("int")).groupBy("shard")
    records = "shard int, records binary"
    frequent = frequent_anchors(rows, frequent_from)
    anchors = rows.mapInArrow(_anchor_hashes(shards, frequent), records)
    shared = anchors.groupBy("shard").applyInPandas(_shared_anchors(shards), records)
    pieces = texts.cogroup(shared.groupBy("shard")).applyInPandas(_pieces(shards), f"{records}, text binary")
    spans = pieces.groupBy("shard").applyInPandas(_repeats(shards), records)
    if len(frequent):
        holders = texts.applyInPandas(_holders(shards, frequent), records)
        earlier = holders.groupBy("shard").applyInPandas(_earlier, records)
        spans = spans.union(
            texts.cogroup(earlier.groupBy("shard")).applyInPandas(_frequent_repeats(shards, frequent), records)
        )
    left = texts.cogroup(spans.groupBy("shard")).applyInPandas(
        _trim, "doc long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return left.select(
        F.nullif("doc", F.lit(int(_LAST))).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept"
    )


def passages_left(spark: SparkSession, folder: str) -> DataFrame:
    """What each document adds to those before it."""
    left = remove_repeated_passages(read_documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
