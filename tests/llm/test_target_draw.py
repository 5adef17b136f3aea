"""The draw towards a target against a plain version, word by word."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from acqlens.llm.target_draw import draw_like

SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(SMALL))
    return words, [crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:], strict=False))]]


def plain_draw(docs, target, share, least_words):
    corpus = Counter(b for _, text in docs for b in features(text)[1])
    aim = Counter(b for text in target for b in features(text)[1])
    all_corpus, all_aim = corpus.total() + 10_000, aim.total() + 10_000

    def gain(b):
        return math.floor(1000 * math.log((aim[b] + 1) * all_corpus / ((corpus[b] + 1) * all_aim)))

    rows, eligible = [], []
    for doc_id, text in docs:
        words, buckets = features(text)
        weight = math.floor(sum(map(gain, buckets)) / len(buckets)) if buckets else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        if len(words) >= least_words:
            eligible.append((-score, doc_id is None, doc_id or 0, len(rows)))
        rows.append([doc_id, len(buckets), weight, score, None])
    for rank, (*_, place) in enumerate(sorted(eligible)[: share * len(eligible) // 100], 1):
        rows[place][4] = rank
    return [tuple(row) for row in rows]


def test_draw_equals_plain_version(spark, odd_documents):
    made_up = [(100 + i, f"Word{i % 7} and word{i % 5}, ÄÖ{i % 3} x{i}" + " more" * (i % 4), "en", "a") for i in range(80)]
    docs = odd_documents.unionByName(
        spark.createDataFrame(made_up, "doc_id long, text string, lang string, source string"), allowMissingColumns=True
    ).withColumns({"score": F.lit(1), "weight": F.lit(2), "rows": F.lit(3)})
    aims = ["word1 and WORD2 more", None, "", "äö1 x5 and"]
    target = spark.createDataFrame([(i, t) for i, t in enumerate(aims)], "item_id long, text string")
    texts = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    for share, least in ((50, 5), (25, 20), (100, 0)):
        found = draw_like(docs, target, share=share, least_words=least).drop("n_words").collect()
        assert sorted(map(tuple, found), key=repr) == sorted(plain_draw(texts, aims, share, least), key=repr)


def test_draw_from_nothing(spark, odd_documents):
    empty = odd_documents.where("false")
    assert draw_like(empty, odd_documents).count() == 0
    assert draw_like(odd_documents, empty).count() == odd_documents.count()
