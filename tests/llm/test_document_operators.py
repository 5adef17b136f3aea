"""Each document operator against a plain version of its rule, on odd and on stored documents."""

import collections
import hashlib
import os
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acqlens.llm import (
    exact_dedup,
    language,
    mixing,
    near_dedup,
    passages,
    pieces,
    quality_model,
    quality_rules,
    sharding,
    token_counts,
)
from acqlens.llm.suffixes import longest_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=["odd rows", "stored"])
def docs(request, spark, data_root, odd_documents):
    if request.param == "odd rows":
        return odd_documents
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")


def _texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_copies(docs):
    groups = collections.defaultdict(list)
    for i, text in _texts(docs):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), i is None, i))
    want = sorted(
        (str(i), str(min(g)[2]), len(g), i == min(g)[2], _sha(text)) for text, g in groups.items() for _, _, i in g
    )
    got = exact_dedup.label_copies(docs).collect()
    assert sorted((str(r[0]), str(r[1]), *r[2:]) for r in got) == want


def test_pieces_match_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    want = sorted((str(i), ids, library.decode(ids)) for i, t in _texts(docs) for ids in [library.encode(t)])
    assert sorted((str(r[0]), r[1], r[2]) for r in pieces.encode_documents(docs, path).collect()) == want


@pytest.mark.parametrize("chunk, overlap", [(token_counts.CHUNK, token_counts.OVERLAP), (60, 4)])
def test_token_counts_match_the_library(docs, chunk, overlap):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE)
    library = Tokenizer.from_file(path)
    want = sorted(
        (str(i), len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in _texts(docs)
    )
    got = token_counts.count_tokens(docs.where("length(text) < 5000 OR text IS NULL OR doc_id = 7"), path, chunk, overlap)
    short = {str(i) for i, t in _texts(docs) if len(t) < 5000 or i == 7}
    assert sorted((str(r[0]), *r[1:]) for r in got.collect()) == [w for w in want if w[0] in short]


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert sorted(r["size"] for r in rows) == sorted(len(WORD.findall(t)) for _, t in _texts(docs))
    assert all(r.taken <= 2 * r["size"] for r in rows)
    taken, target = collections.Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert rows == mixing.mix_sources(docs).collect()


def test_shards_are_even_and_slots_have_no_gaps(docs):
    rows = sharding.assign_shards(docs, shards=4).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_curve_visits_neighbours(spark):
    cell = [F.floor(F.col("id") / 8**k) % 8 for k in range(3)]
    cells = spark.range(512).select(sharding.hilbert_index(cell, 3), *cell).collect()
    way = [np.array(r[1:]) for r in sorted(cells)]
    assert sorted(r[0] for r in cells) == list(range(512))
    assert all(abs(a - b).sum() == 1 for a, b in zip(way, way[1:], strict=False))


def test_longest_repeats():
    rng = np.random.default_rng(1)
    for _ in range(50):
        texts = [rng.integers(0, 3, rng.integers(0, 20)).tolist() for _ in range(3)]
        want = []
        for t in texts:
            for i in range(len(t)):
                same = [next((k for k in range(len(t)) if t[i + k : i + k + 1] != t[j + k : j + k + 1] or max(i, j) + k >= len(t)), 0)
                        for j in range(len(t)) if j != i]
                want.append(max(same, default=0))
        symbols, owner = np.array(sum(texts, []), np.int64), np.repeat(np.arange(3), [len(t) for t in texts])
        assert longest_repeats(symbols, owner).tolist() == want


def test_repetition_counts(docs):
    want = []
    for i, text in _texts(docs):
        words = WORD.findall(text)
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        want.append((str(i), len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(again)))
    got = quality_rules.judge_repetition(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_repeat_words")
    assert sorted((str(r[0]), *r[1:]) for r in got.collect()) == sorted(want)


def test_near_copies(docs):
    sets = collections.defaultdict(set)
    for i, text in _texts(docs):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] |= {tuple(words[k : k + 4]) for k in range(max(len(words) - 3, min(len(words), 1)))}
    name = {i: i for i in sets if i is not None}
    for _ in name:
        before = dict(name)
        for a in name:
            for b in name:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    name[a] = min(name[a], name[b])
        if before == name:
            break
    got = near_dedup.label_near_copies(docs.where("doc_id IS NOT NULL")).collect()
    assert {r.doc_id: r.component_id for r in got} == name
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in got)


def _without_repeats(texts):
    first = {}
    for i, raw in sorted(texts):
        for p in range(len(raw) - 49):
            first.setdefault(raw[p : p + 50], i)
    want = []
    for i, raw in texts:
        gone = {p + k for p in range(len(raw) - 49) if first[raw[p : p + 50]] < i for k in range(50)}
        want.append((i, len(raw), len(gone), bytes(b for p, b in enumerate(raw) if p not in gone)))
    return sorted(want)


def test_repeated_passages(docs):
    texts = [(i, t.encode()[:6000]) for i, t in _texts(docs) if i is not None]
    want = _without_repeats(texts)
    cut = docs.sparkSession.createDataFrame([(i, raw.decode(errors="ignore")) for i, raw in texts], "doc_id long, text string")
    if any(len(raw.decode(errors="ignore").encode()) != len(raw) for _, raw in texts):
        pytest.skip("the cut fell inside a character")
    got = passages.remove_repeated_passages(cut).select("doc_id", "n_bytes", "n_removed", "kept").collect()
    assert sorted((r[0], r[1], r[2], bytes(r[3])) for r in got) == want


def test_very_common_passages_are_not_gathered_in_one_shard(spark):
    # Made-up texts: most share a passage between words of their own, and some are exact copies.
    chance = np.random.default_rng(5)
    words = [f"{w:x}" for w in chance.integers(1 << 12, 1 << 30, 3000)]
    passage = " ".join(words[:60])
    own = [" ".join(chance.choice(words, 30)) for _ in range(400)]
    texts = [(i, own[i // 3 * 3 if i % 4 else i] + (f" {passage} " if i % 5 else " ") + own[-i]) for i in range(400)]
    docs = spark.createDataFrame(texts + [(i + 400, texts[7][1]) for i in range(200)], "doc_id long, text string")
    rows = docs.select(F.col("doc_id").alias("row"), "text")
    frequent = passages.frequent_anchors(rows, 50)
    gathered = rows.repartition(3).mapInArrow(passages._anchor_hashes(8, frequent), "shard int, records binary").collect()
    sizes = collections.Counter(
        (r.shard, int(h)) for r in gathered for h in passages._unpack([r.records], passages._ANCHOR)["hash"]
    )
    assert len(frequent) and 1 < max(sizes.values()) <= 50
    got = passages.remove_repeated_passages(docs, 20_000, 50).select("doc_id", "n_bytes", "n_removed", "kept").collect()
    want = _without_repeats([(r.doc_id, r.text.encode()) for r in docs.collect()])
    assert sorted((r[0], r[1], r[2], bytes(r[3])) for r in got) == want


def test_scripts_with_many_letters_are_told_apart():
    # Made-up words in the letters of each script; the two with the most letters share one script.
    chance = np.random.default_rng(3)
    scripts = {"el": (0x3B1, 24), "en": (0x61, 26), "ru": (0x430, 32), "x1": (0x4E00, 1500), "x2": (0x5800, 1500)}
    texts = {}
    for name, (start, count) in scripts.items():
        words = ["".join(map(chr, start + chance.integers(0, count, 4))) for _ in range(800)]
        texts[name] = [" ".join(chance.choice(words, 2000)), " ".join(chance.choice(words, 50))]
    model = language.LanguageModel({name: learned for name, (learned, _) in texts.items()})
    assert model.predict([new for _, new in texts.values()])[0] == list(scripts)


def test_languages_with_only_short_texts_are_learned(spark):
    rows = [(i, "the river runs past the old mill and on to the sea " * 3, "en") for i in range(20)]
    rows += [(i, "joki virtaa vanhan myllyn ohi", "fi") for i in range(20, 40)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict(["vanhan myllyn joki", "the old river"])[0] == ["fi", "en"]


def test_held_out_languages_and_quality(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    named = language.document_languages(spark, folder).join(docs, "doc_id").where("held_out")
    assert named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality_model.document_quality(spark, folder).join(labels, "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_empty_tables_give_empty_results(odd_documents):
    none = odd_documents.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    model = language.LanguageModel({})
    results = [
        exact_dedup.label_copies(none), pieces.encode_documents(none, path), mixing.mix_sources(none),
        sharding.assign_shards(none), quality_rules.judge_repetition(none), near_dedup.label_near_copies(none),
        passages.remove_repeated_passages(none), language.identify_languages(none, model),
    ]
    assert [r.count() for r in results] == [0] * len(results)
