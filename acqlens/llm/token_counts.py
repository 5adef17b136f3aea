"""Count the tokens of documents of any length in bounded memory.

A huge document is encoded in chunks that overlap.  Where two chunks overlap,
both encodings are cut at a common token start that no other text can move, so
the parts add up to the encoding of the whole.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice
from unicodedata import ucd_3_2_0

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acqlens.llm.batches import text_slices
from acqlens.llm.text import read_documents, whole_text

VOCABULARY_FILE = "byte_bpe_50k.json"
MODEL_LIMIT = 1024
CHUNK = 32_768  # characters
OVERLAP = 512

# A single space between two other characters: a token always starts there.
_STABLE = re.compile(r"(?<=\S) (?=\S)")
_SPACE_BY_SPACE = re.compile(r" (?:\s|\Z)|\s ")


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _is_stable(text: str, at: int) -> bool:
    """Whether a token starts here in every encoding that contains these three characters.

    The vocabulary's split pattern never joins a character to a space or line
    break after it, and always joins a single space to what follows.  It also
    parts letters from digits, and both from punctuation after them, which gives
    texts without spaces their cuts.  Letters are those of an old version of
    Unicode, on which all later ones agree.
    """
    before, here = text[at - 1], text[at]
    if here == " ":
        return not before.isspace() and not text[at + 1].isspace()
    if here == "\n":
        return not before.isspace()
    left, right = ucd_3_2_0.category(before)[0], ucd_3_2_0.category(here)[0]
    return left in "LN" and right in "LNP" and left != right


def count_in_chunks(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of `text`, encoding little more than `chunk` characters at once."""

    held: dict[tuple[int, int], list[int]] = {}

    def token_starts(first: int, last: int) -> list[int]:
        """Where the tokens of text[first:last] start; the latest chunk is remembered."""
        span = (first, min(last, len(text)))
        if span not in held:
            encoding = tokenizer.encode(text[slice(*span)], add_special_tokens=False)
            held[span] = [first + start for start, _ in encoding.offsets]
        return held[span]

    total, entry, first, width = 0, 0, 0, overlap
    while first + chunk + width < len(text):
        following = first + chunk
        end = following + width
        own = token_starts(first, end)
        others = set(token_starts(following, following + max(chunk, width) + overlap))
        shared = (s for s in own[bisect_left(own, following + 1) :] if s in others and s + 1 < end)
        cut = next((s for s in shared if _is_stable(text, s)), None)
        if cut is None:
            width *= 4
            continue
        total += bisect_left(own, cut) - bisect_left(own, entry)
        held = {span: starts for span, starts in held.items() if span[0] == following}
        entry, first, width = cut, following, overlap
    own = token_starts(first, len(text))
    return total + len(own) - bisect_left(own, entry)


class WordCounter:
    """Count tokens word by word; each new word is encoded once and remembered.

    Texts are cut at their stable token starts, so the counts of the words add
    up to the count of the text.
    """

    def __init__(self, tokenizer: Tokenizer, most_words: int = 800_000):
        self._tokenizer = tokenizer
        self._most_words = most_words
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self._opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self._clear()

    def _clear(self) -> None:
        self._number: defaultdict[str, int] = defaultdict()
        self._number.default_factory = self._number.__len__
        self._tokens = np.empty(0, np.int64)

    def _encode(self, texts: list[str]) -> list[int]:
        return list(map(len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)))

    def _new_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each word with a space before it.

        Plain words are encoded as one text; each starts at the token with its space.
        """
        plain = np.fromiter((bool(w) and " " not in w and w == w.strip() for w in words), bool, len(words))
        tokens = np.zeros(len(words), np.int64)
        if plain.any():
            text = " " + " ".join(w for w, p in zip(words, plain.tolist(), strict=True) if p)
            (encoding,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
            starts = np.flatnonzero(self._opens[np.array(encoding.ids)])
            tokens[plain] = np.diff(np.r_[starts, len(encoding)])
        other = np.flatnonzero(~plain)
        tokens[other] = self._encode([" " + words[i] for i in other.tolist()])
        return tokens

    def count(self, texts: list[str]) -> list[int]:
        words: list[str] = []
        first, later = [], []
        for text in texts:
            parts = text.split(" ") if text[:1] != " " and not _SPACE_BY_SPACE.search(text) else _STABLE.split(text)
            first.append(parts[0])
            words += parts[1:]
            later.append(len(parts) - 1)
        if len(self._number) > self._most_words:
            self._clear()
        known = len(self._number)
        index = np.fromiter(map(self._number.__getitem__, words), np.int64, len(words))
        if new := len(self._number) - known:
            latest = list(islice(reversed(self._number), new))[::-1]
            self._tokens = np.concatenate([self._tokens, self._new_words(latest)])
        upto = np.r_[0, np.cumsum(self._tokens[index])]
        ends = np.cumsum(later, dtype=np.int64)
        return (upto[ends] - upto[ends - np.array(later, np.int64)] + np.array(self._encode(first), np.int64)).tolist()


@lru_cache(maxsize=2)
def _word_counter(path: str) -> WordCounter:
    return WordCounter(_tokenizer(path))


def _counter(path: str, chunk: int, overlap: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, words = _tokenizer(path), _word_counter(path)
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            short = [t for t in texts if len(t) <= chunk + overlap]
            counts = iter(words.count(short))
            tokens = [
                next(counts) if len(t) <= chunk + overlap else count_in_chunks(tokenizer, t, chunk, overlap)
                for t in texts
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return count


def count_tokens(docs: DataFrame, vocabulary_path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Tokens of every whole text under a byte-level vocabulary with its usual split pattern.

    Returns doc_id, n_bytes and n_tokens, one row per input row.  NULL and empty
    texts have 0 of both.  Special tokens are not added; where a text spells
    one, it counts as that token.  Repeated rows repeat in the result.  Other
    columns are not read; an empty table gives an empty result.
    """
    text = whole_text()
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    return rows.mapInArrow(_counter(vocabulary_path, chunk, overlap), "doc_id long, n_bytes long, n_tokens long")


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Token count per document, and whether it exceeds the model's context."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(read_documents(spark, folder), path).withColumn("over_limit", F.col("n_tokens") > MODEL_LIMIT)
