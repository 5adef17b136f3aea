"""Long texts without spaces, sources that hold most rows, and the sums that shards and mixes must add up to."""

import collections
import os
import re
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from acqlens.llm import mixing, sharding, token_counts
from acqlens.llm.running import add_running_total


class _Recorder:
    """A tokenizer that notes how long the texts are that it encodes."""

    def __init__(self, tokenizer):
        self._tokenizer, self.lengths = tokenizer, []

    def encode(self, text, **options):
        self.lengths.append(len(text))
        return self._tokenizer.encode(text, **options)


@pytest.mark.parametrize("text", [
    "天地玄黄，宇宙洪荒。日月盈昃、辰宿列张！" * 2_000,
    "aGVsbG8gd29ybGQ5+/x7Qm" * 2_000,
    "it's<|endoftext|>don't.it'll,2nd'ss" * 1_500,
    "line\n\n  line\r\nword\n" * 2_500,
])
def test_long_texts_without_spaces_are_counted_in_small_chunks(text):
    # Made-up texts: Chinese prose, encoded bytes, contractions around a special string, line breaks.
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE))
    recorder = _Recorder(tokenizer)
    for chunk, overlap in ((2_000, 64), (777, 9)):
        got = token_counts.count_in_chunks(recorder, text, chunk, overlap)
        assert got == len(tokenizer.encode(text, add_special_tokens=False))
    assert max(recorder.lengths) < 5_000


def test_running_totals_of_a_unit_that_holds_most_rows(spark):
    rng = np.random.default_rng(3)
    rows = [("most" if i % 10 else f"few {i % 7}", int(s), i, int(a))
            for i, (s, a) in enumerate(zip(rng.integers(0, 2**62, 3_000), rng.integers(0, 50, 3_000), strict=True))]
    counts = collections.Counter(r[0] for r in rows)
    table = spark.createDataFrame(rows, "unit string, spot long, tie long, amount long")
    units = spark.createDataFrame([(u, n, n * 2) for u, n in counts.items()], "unit string, unit_rows long, extra long")
    got = {r.tie: (r.before, r.extra) for r in add_running_total(table, units, "amount", ["tie"], 100).collect()}
    want = {}
    for unit, n in counts.items():
        own = sorted((s, t, a) for u, s, t, a in rows if u == unit)
        sums = accumulate((a for *_, a in own), initial=0)
        want |= {t: (before, n * 2) for (_, t, _), before in zip(own, sums, strict=False)}
    assert got == want


def test_targets_share_the_mix_by_weight(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    sizes = collections.Counter()
    for r in docs.collect():
        sizes[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    want, rest, free = {}, 1.5 * sum(sizes.values()), set(names)
    while free:
        level = rest / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * sizes[s]}
        want |= {s: 2.0 * sizes[s] for s in full} if full else {s: level * weight[s] for s in free}
        rest -= sum(2 * sizes[s] for s in full)
        free = free - full if full else set()
    got = mixing.mix_sources(docs).select("source", "target").distinct().collect()
    assert {r.source: r.target for r in got} == pytest.approx(want)


def test_shards_know_sizes_and_checksums(odd_documents):
    want = collections.Counter(
        (r.doc_id, len((r.text or "").encode()) + 16, zlib.crc32((r.text or "").encode())) for r in odd_documents.collect()
    )
    got = sharding.assign_shards(odd_documents, shards=3).select("doc_id", "size", "text_crc32").collect()
    assert collections.Counter(map(tuple, got)) == want
