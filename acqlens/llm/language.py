"""Name the language whose text explains a document in the fewest phrases.

For each language, a suffix automaton of labelled text accepts every string
that occurs in that text.  A document is cut into the longest phrases each
automaton accepts; the language that needs the fewest phrases per character
wins.  The automata are tables of numbers, and all pieces of a batch of
documents walk through them side by side.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acqlens.llm.batches import text_slices
from acqlens.llm.text import read_documents, whole_text

UNKNOWN = "und"
SAMPLE_CHARACTERS = 20_000  # labelled text per language that is learned
SAMPLE_SHARE = 1_000  # of each sampled document, so that many documents take part
PIECE = 400  # characters that one walk covers
TRIES = 100  # random places tried for a state before the table grows


class Alphabet:
    """Characters as numbers: 0 between words, 1 for letters that none of the texts has."""

    def __init__(self, texts: Iterable[str]):
        code = np.frombuffer("".join(texts).lower().encode("utf-32-le", "replace"), np.uint32)
        self._letter = np.zeros(0x110000, np.int32)
        self._letter[[c for c in range(0x110000) if chr(c).isalpha()]] = 1
        values = np.unique(code)
        values = values[self._letter[values] > 0]
        self._letter[values] = np.arange(2, 2 + len(values))
        self.size = 2 + len(values)

    def number(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all texts one after another, without doubled gaps, and each text's count."""
        texts = [" " + t.lower() for t in texts]
        code = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
        owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))
        numbers = self._letter[code]
        keep = np.r_[True, (numbers[1:] > 0) | (numbers[:-1] > 0)] if len(numbers) else np.empty(0, bool)
        return numbers[keep], np.bincount(owner[keep], minlength=len(texts))


def suffix_automaton(numbers: np.ndarray) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring, for each state."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in numbers.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(moves)
                moves.append(moves[target].copy())
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    return moves


def interleave(moves: list[dict[int, int]], alphabet: int) -> tuple[np.ndarray, int]:
    """Lay the states' transitions into each other's gaps, so that large alphabets take little room.

    Each state gets a place of its own.  The entry at a state's place plus a
    symbol has the place of the state it belongs to in its upper half, and that
    of the next state in the lower.  Returns the entries and the first state's place.
    """
    chance = random.Random(1)
    room = 4 * sum(map(len, moves)) + len(moves)
    taken, places = bytearray(room + alphabet), [0] * len(moves)
    used = set()
    for state in sorted(range(len(moves)), key=lambda s: -len(moves[s])):
        for _ in range(TRIES):
            place = chance.randrange(room)
            if place not in used and not any(taken[place + symbol] for symbol in moves[state]):
                break
        else:
            place = len(taken)
            taken.extend(bytes(alphabet))
        used.add(place)
        places[state] = place
        for symbol in moves[state]:
            taken[place + symbol] = 1
    table = np.full(len(taken), -1, np.int64)
    for place, own in zip(places, moves, strict=True):
        for symbol, following in own.items():
            table[place + symbol] = place << 32 | places[following]
    return table, places[0]


class LanguageModel:
    """Suffix automata of labelled texts, one for each language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self._alphabet = Alphabet(samples.values())
        self._tables = []
        for language in self.languages:
            numbers, _ = self._alphabet.number([samples[language]])
            table, root = interleave(suffix_automaton(numbers), self._alphabet.size)
            # Where no phrase goes on, a new one starts from the root.
            first = table[root : root + self._alphabet.size]
            restart = np.where(first >> 32 == root, first & 0xFFFFFFFF, root)
            self._tables.append((table, root, restart))

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that each language needs for each text, and the texts' letters and gaps."""
        numbers, counts = self._alphabet.number(texts)
        # Every text is cut into pieces of equal length, so that none waits for a long one.
        pieces = -(-counts // PIECE)
        padded = np.zeros(int(pieces.sum()) * PIECE, np.int32)
        ends = np.cumsum(counts)
        shift = (np.cumsum(pieces) - pieces) * PIECE - (ends - counts)
        padded[np.arange(len(numbers)) + np.repeat(shift, counts)] = numbers
        by_step = np.ascontiguousarray(padded.reshape(-1, PIECE).T)
        owner = np.repeat(np.arange(len(texts)), pieces)
        totals = np.zeros((len(self.languages), len(texts)), np.int64)
        left = counts[owner] - (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE
        order = np.argsort(-left, kind="stable")  # pieces that end early leave from the back
        by_step, left, owner = by_step[:, order], left[order], owner[order]
        alive = np.searchsorted(-left, -np.arange(PIECE), side="left")
        for k, (table, root, restart) in enumerate(self._tables):
            state = np.full(len(owner), root, np.int64)
            count = np.ones(len(owner), np.int32)
            for step in range(PIECE):
                n = alive[step]
                if not n:
                    break
                symbol = by_step[step, :n]
                move = table[state[:n] + symbol]
                ends = move >> 32 != state[:n]
                count[:n] += ends
                state[:n] = np.where(ends, restart[symbol], move & 0xFFFFFFFF)
            totals[k] = np.bincount(owner, weights=count, minlength=len(texts))
        return totals, counts

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and certainty of each text; a text without letters has neither."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        phrases, counts = self.phrases(texts)
        rate = phrases / np.maximum(counts, 1)
        best = rate.argmin(axis=0)
        ordered = np.sort(rate, axis=0)
        second = ordered[1] if len(self.languages) > 1 else 2 * ordered[0]
        lettered = counts > 1
        certainty = np.where(lettered, 1 - ordered[0] / np.maximum(second, 1e-9) / 2, 0.0)
        return [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)], certainty


def learn_languages(labelled: DataFrame, characters: int = SAMPLE_CHARACTERS, share: int = SAMPLE_SHARE) -> LanguageModel:
    """Learn from a bounded sample of documents with a language.

    About `characters` characters of each language are brought to the driver,
    at most `share` from any document, however short it is.  Which documents
    take part, and from which place in them, depends on hashes of their ids, so
    reruns agree.  Sizes, one row per language, go to every task, so that no text
    is exchanged.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    sizes = usable.groupBy("lang").agg(F.sum(F.least(F.length("text"), F.lit(share))).alias("available"))
    spot = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1_000_000)) / F.lit(1_000_000.0)
    starts = F.greatest(F.length("text") - share, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64(F.lit(11), "doc_id"), starts) + 1).cast("int")
    sample = (
        usable.join(F.broadcast(sizes), "lang")
        .where(spot < F.lit(1.5 * characters) / F.col("available"))
        .select("lang", F.substring("text", start, F.lit(share)).alias("text"), spot.alias("spot"), "doc_id")
        .collect()
    )
    texts: dict[str, list[str]] = {}
    for row in sorted(sample, key=lambda r: (r.spot, r.doc_id is None, r.doc_id, r.text)):
        texts.setdefault(row.lang, []).append(row.text)
    return LanguageModel({lang: " ".join(parts)[:characters] for lang, parts in texts.items()})


def _namer(model: LanguageModel) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            languages, certainty = model.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(certainty, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    return name


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text.

    Returns doc_id, lang_pred and score (certainty from 0 to 1), one row per
    input row.  Texts that are NULL or have no letter get `und` and 0.  Ties go
    to the language first in the alphabet.  Repeated rows repeat in the result.
    Other columns are not read; an empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return rows.mapInArrow(_namer(model), "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """A fifth of the ids, never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, folder)
    model = learn_languages(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
