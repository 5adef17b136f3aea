"""Byte-pair encoding with a SentencePiece model, for many words at a time.

The words of a batch lie one after another in flat arrays of symbols.  Every
round finds the best pair of each word, merges its occurrences from the left in
all words at once, and closes the gaps, until no word has a pair to merge.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from itertools import islice

import numpy as np
import sentencepiece

from acqlens.llm.batches import gather_runs

SPACE = "▁"  # how a model writes a space
_SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NONE = np.int64(2**62)


class PieceModel:
    """Encode and decode as the sentencepiece library does with the same file.

    The file must hold a byte-pair model with byte fallback, an identity
    normaliser and no user-defined pieces; another kind raises ValueError.
    """

    def __init__(self, path: str, most_cached: int = 400_000):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = np.full(256, -1, np.int32)
        special = set()
        for i in range(size):
            if model.is_byte(i):
                self.byte_ids[int(pieces[i][3:5], 16)] = i
                special.add(i)
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                special.add(i)
        probe = "ﬁ Ａ  x "
        if (self.byte_ids < 0).any() or model.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError("the model needs byte fallback and an identity normaliser")
        self.id_of = {p: i for i, p in enumerate(pieces) if i not in special}
        if any(SPACE in p.lstrip(SPACE) for p in self.id_of):
            raise ValueError("the model has pieces that span a space")
        self._load_merges(model)
        self._load_piece_bytes(model, pieces, special)
        self._most_cached = most_cached
        self._clear()

    def _load_merges(self, model) -> None:
        """Every way to split a piece into two symbols is a pair that makes it."""
        symbols = dict(self.id_of)
        for piece in self.id_of:
            for char in piece:
                symbols.setdefault(char, len(symbols) + model.vocab_size())
        left, right, made = [], [], []
        for piece, i in self.id_of.items():
            for cut in range(1, len(piece)):
                a, b = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if a is not None and b is not None:
                    left.append(a), right.append(b), made.append(i)
        scores = np.array([model.get_score(i) for i in range(model.vocab_size())])
        # Equal scores share a rank, so that the leftmost pair wins among them.
        rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        keys = np.array(left, np.int64) << 32 | np.array(right, np.int64)
        made = np.array(made, np.int64)
        # A table of twice as many slots as keys; keys that meet go to the next.
        self._bits = int(len(keys) * 8).bit_length()
        self._keys = np.full((1 << self._bits) + 64, -1, np.int64)
        self._made = np.full(len(self._keys), _NONE, np.int64)
        self._probes = 1
        waiting, slot = np.arange(len(keys)), self._slot(keys)
        while len(waiting):
            first = np.unique(slot, return_index=True)[1]
            first = first[self._keys[slot[first]] < 0]
            self._keys[slot[first]] = keys[waiting[first]]
            self._made[slot[first]] = rank[made[waiting[first]]] << 32 | made[waiting[first]]
            rest = np.ones(len(waiting), bool)
            rest[first] = False
            waiting, slot = waiting[rest], slot[rest] + 1
            self._probes += bool(len(waiting))
        self.char_ids = np.full(0x110000, -1, np.int32)
        for text, i in symbols.items():
            if len(text) == 1:
                self.char_ids[ord(text)] = i
        self.vocab_size = model.vocab_size()

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self._bits)).astype(np.int64)

    def _load_piece_bytes(self, model, pieces: list[str], special: set[int]) -> None:
        texts = []
        for i, piece in enumerate(pieces):
            if model.is_byte(i):
                texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_unknown(i):
                texts.append(" ⁇ ".encode())
            else:
                texts.append(b"" if i in special else piece.replace(SPACE, " ").encode())
        self._text = np.frombuffer(b"".join(texts), np.uint8)
        self._text_length = np.array([len(t) for t in texts], np.int64)
        self._text_start = np.cumsum(self._text_length) - self._text_length

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and id of the piece that each pair makes, in one number."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slot = self._slot(keys)
        out = np.where(self._keys[slot] == keys, self._made[slot], _NONE)
        open_ = np.flatnonzero((out == _NONE) & (self._keys[slot] >= 0))
        for _ in range(1, self._probes):
            if not len(open_):
                break
            slot[open_] += 1
            found = self._keys[slot[open_]] == keys[open_]
            out[open_[found]] = self._made[slot[open_[found]]]
            open_ = open_[~found & (self._keys[slot[open_]] >= 0)]
        return out

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and the number of each word."""
        code = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), lengths)
        symbol = self.char_ids[code].astype(np.int64)
        symbol = np.where(symbol < 0, -1 - code.astype(np.int64), symbol)  # a character no piece has
        done_symbol, done_word, done_place = [], [], []
        place = np.arange(len(symbol))
        pair = np.full(len(symbol), _NONE)
        fresh = np.flatnonzero(word[:-1] == word[1:]) if len(word) else np.empty(0, np.int64)
        while True:
            known = fresh[(symbol[fresh] >= 0) & (symbol[fresh + 1] >= 0)]
            pair[fresh] = _NONE
            pair[known] = self._merged(symbol[known], symbol[known + 1])
            if not len(symbol):
                break
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            counts = np.diff(np.r_[starts, len(word)])
            best = np.minimum.reduceat(pair, starts)
            live = np.repeat(best < _NONE, counts)
            if not live.all():  # finished words leave the arrays
                done = ~live
                done_symbol.append(symbol[done]), done_word.append(word[done]), done_place.append(place[done])
                symbol, word, place, pair = symbol[live], word[live], place[live], pair[live]
                counts, best = counts[best < _NONE], best[best < _NONE]
                if not len(symbol):
                    break
            lowest = np.repeat(best >> 32, counts)
            hit = np.flatnonzero(pair >> 32 == lowest)
            # In a row of overlapping hits, every second one merges.
            new_row = np.r_[True, np.diff(hit) > 1]
            row_start = np.maximum.accumulate(np.where(new_row, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - row_start) % 2 == 0]
            symbol[hit] = pair[hit] & 0xFFFFFFFF
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            changed = np.zeros(len(symbol), bool)
            changed[hit] = True
            symbol, word, place, pair, changed = (x[keep] for x in (symbol, word, place, pair, changed))
            changed[:-1] |= changed[1:]
            fresh = np.flatnonzero(changed)
            last = np.r_[word[1:] != word[:-1], True]
            pair[fresh] = _NONE
            fresh = fresh[~last[fresh]]
        order = np.argsort(np.concatenate(done_place or [place]), kind="stable")
        symbol = np.concatenate(done_symbol or [symbol])[order]
        word = np.concatenate(done_word or [word])[order]
        return self._with_bytes(symbol, word, len(words))

    def _with_bytes(self, symbol: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Write characters that no piece has as the ids of their UTF-8 bytes."""
        odd = np.flatnonzero((symbol < 0) | (symbol >= self.vocab_size))
        if len(odd):
            char_of = {int(self.char_ids[c]): c for c in np.flatnonzero(self.char_ids >= self.vocab_size)}
            spelled = {
                s: self.byte_ids[list(chr(-1 - s if s < 0 else char_of[s]).encode("utf-8", "replace"))]
                for s in np.unique(symbol[odd]).tolist()
            }
            counts = np.ones(len(symbol), np.int64)
            counts[odd] = [len(spelled[s]) for s in symbol[odd].tolist()]
            at = np.cumsum(counts) - counts
            word, wide = np.repeat(word, counts), np.repeat(symbol, counts)
            wide[gather_runs(at[odd], counts[odd])] = np.concatenate([spelled[s] for s in symbol[odd].tolist()])
            symbol = wide
        return symbol.astype(np.int32), np.bincount(word, minlength=n_words)

    def _clear(self) -> None:
        """Forget all words.  A word not met before gets the next number."""
        self._number: defaultdict[str, int] = defaultdict()
        self._number.default_factory = self._number.__len__
        self._ids = np.empty(0, np.int32)
        self._length = np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of each text."""
        words: list[str] = []
        counts = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text:
                found = _words(text)
                counts[i] = len(found)
                words += found
        if len(self._number) > self._most_cached:
            self._clear()
        known = len(self._number)
        index = np.fromiter(map(self._number.__getitem__, words), np.int64, len(words))
        if new := len(self._number) - known:
            latest = list(islice(reversed(self._number), new))[::-1]
            ids, lengths = self.encode_words([SPACE + w for w in latest])
            self._ids, self._length = np.concatenate([self._ids, ids]), np.concatenate([self._length, lengths])
            self._start = np.cumsum(self._length) - self._length
        if not words:
            return np.empty(0, np.int32), counts
        lengths = self._length[index]
        totals = np.r_[0, np.cumsum(lengths)]
        ends = np.cumsum(counts)
        return self._ids[gather_runs(self._start[index], lengths)], totals[ends] - totals[ends - counts]

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts of rows of ids that lie one after another."""
        lengths = self._text_length[ids]
        raw = self._text[gather_runs(self._text_start[ids], lengths)].tobytes()
        totals = np.r_[0, np.cumsum(lengths)]
        ends = np.cumsum(counts)
        texts = []
        for first, last in zip(totals[ends - counts].tolist(), totals[ends].tolist(), strict=True):
            text = _decode_utf8(raw[first:last])
            texts.append(text[1:] if text.startswith(" ") else text)
        return texts


def _words(text: str) -> list[str]:
    """Cut before each run of spaces.  Every word starts with a space, left out here."""
    text = text.replace(SPACE, " ")
    if "  " not in text and text[0] != " ":
        return text.split(" ")
    return [word[1:] for word in _SEGMENT.findall(SPACE + text.replace(" ", SPACE))]


def _decode_utf8(raw: bytes) -> str:
    """UTF-8 as text, with one replacement character for each byte that fits nowhere."""
    try:
        return raw.decode()
    except UnicodeDecodeError as error:
        good = raw[: error.start].decode()
        return good + "�" + _decode_utf8(raw[error.start + 1 :])


@lru_cache(maxsize=2)
def load_piece_model(path: str) -> PieceModel:
    """One model per Python worker and file."""
    return PieceModel(path)
