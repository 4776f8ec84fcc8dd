"""Encoding texts as subword pieces and back, with the merges of a SentencePiece BPE model.

The ids are those that the sentencepiece library gives, end id included. Text is
cut into words, each a run of spaces and what follows them, since no piece spans
a space that comes later. Every distinct word is merged once: all words' symbols
lie in one flat array, and each round joins, in every word, the pairs of the
word's best rank, from the left. Words longer than ``LONG_WORD`` symbols (a text
without spaces) take the same merges from a priority queue.

Null texts count as empty; an empty text has the end id only. Texts may be of any
length. Characters without a piece are written as their UTF-8 bytes.
"""

from __future__ import annotations

import heapq
import re
import sys
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_WORD = 400
# Words whose ids a task remembers before it starts afresh: about 100 MB.
MOST_KNOWN = 400_000
WORDS = re.compile(r" *[^ ]+| +")
SPACE = "▁"
NONE = np.iinfo(np.int32).max


class Pieces:
    """A model's pieces, and the table of symbol pairs that merge into one."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = p = SentencePieceProcessor(model_proto=model)
        ids = range(p.vocab_size())
        pieces = {p.id_to_piece(i): i for i in ids
                  if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))}
        self.bytes = np.array([p.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if (not all(map(p.is_byte, self.bytes.tolist())) or p.normalize(" a  b") != f"{SPACE}{SPACE}a{SPACE}{SPACE}b"
                or any(SPACE in x.lstrip(SPACE) for x in pieces)):
            raise ValueError("the model must keep white space, fall back to bytes and start words with their spaces")
        # A character inside pieces that is no piece itself still merges; it gets a number above the ids.
        letters = {c: pieces.get(c, len(ids) + n) for n, c in enumerate(sorted(set("".join(pieces))))}
        # Symbol of every code point; those in no piece are negative.
        self.letters = ~np.arange(sys.maxunicode + 1)
        self.letters[[ord(c) for c in letters]] = list(letters.values())
        self.unlisted = np.array([ord(c) for c, n in letters.items() if n >= len(ids)], np.int64)
        scores = np.array([p.get_score(i) for i in ids])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        symbols = pieces | letters
        pairs = sorted((symbols[x[:k]] << 32 | symbols[x[k:]], i) for x, i in pieces.items()
                       for k in range(1, len(x)) if x[:k] in symbols and x[k:] in symbols)
        self.pair_keys, self.wholes = (np.array(x, np.int64) for x in zip(*pairs))
        # A piece that can go on into one of the same or a better rank: what it makes must be
        # looked at before the next merge, so its places are merged one by one.
        self.one_by_one = np.zeros(len(ids), bool)
        for part in (self.pair_keys >> 32, self.pair_keys & 0xFFFFFFFF):
            known = part < len(ids)
            part, whole = part[known], self.wholes[known]
            self.one_by_one[part[self.rank[whole] <= self.rank[part]]] = True
        # Ids of words seen before, as the bytes of 4-byte numbers.
        self.words: dict[str, bytes] = {}

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes; -1 where there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.wholes[at], -1)

    def symbols(self, text: str) -> np.ndarray:
        """One symbol a character."""
        return self.letters[np.frombuffer(text.encode("utf-32-le"), np.uint32)]

    def ids(self, symbol: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols and their words after characters without a piece are turned into bytes."""
        size = len(self.rank)
        spelt = (symbol < 0) | (symbol >= size)
        if not spelt.any():
            return symbol, word
        points = np.where(symbol < 0, ~symbol, symbol)
        points[symbol >= size] = self.unlisted[symbol[symbol >= size] - size]
        points = points[spelt]
        lengths = np.ones(len(symbol), np.int64)
        lengths[spelt] += (points > 0x7F).astype(int) + (points > 0x7FF) + (points > 0xFFFF)
        symbol, word = np.repeat(symbol, lengths), np.repeat(word, lengths)
        written = points.astype("<u4").tobytes().decode("utf-32-le").encode()
        symbol[np.repeat(spelt, lengths)] = self.bytes[np.frombuffer(written, np.uint8)]
        return symbol, word

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, all merged side by side in rounds."""
        symbol = self.symbols("".join(words))
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        whole, changed, done = np.full(len(symbol), -1), np.arange(len(symbol)), []
        while len(symbol):
            changed = changed[changed < len(symbol) - 1]
            whole[changed] = np.where(word[changed] == word[changed + 1],
                                      self.merged(symbol[changed], symbol[changed + 1]), -1)
            rank = np.where(whole >= 0, self.rank[whole], NONE)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            best = np.minimum.reduceat(rank, starts)
            going = np.repeat(best < NONE, sizes)
            done.append((word[~going], symbol[~going]))
            take = (rank == np.repeat(best, sizes)) & going
            at = np.flatnonzero(take)
            # From the left: of places that overlap in a row every second one, and of a
            # piece that must be merged one by one the first.
            row = np.cumsum(np.r_[True, np.diff(at) > 1]) - 1
            place = np.arange(len(at))
            keep = (place - place[np.r_[True, np.diff(row) > 0]][row]) % 2 == 0 if len(at) else np.zeros(0, bool)
            first = np.r_[True, word[at][1:] != word[at][:-1]] if len(at) else keep
            single = np.zeros(len(words), bool)
            single[word[at[self.one_by_one[whole[at]]]]] = True
            at = at[keep & (first | ~single[word[at]])]
            symbol[at], whole[at] = whole[at], -1
            going[at + 1] = False
            new = np.zeros(len(symbol), bool)
            new[at] = True
            new = new[going]
            new[:-1] |= new[1:]
            changed = np.flatnonzero(new)
            symbol, word, whole = symbol[going], word[going], whole[going]
        word, symbol = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        symbol, word = self.ids(symbol[order], word[order])
        ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
        ids = symbol.astype(np.int32).tobytes()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def merge_long(self, word: str) -> bytes:
        """Ids of one long word, merged in the order of a priority queue."""
        symbol = self.symbols(word).tolist()
        after, before = list(range(1, len(symbol) + 1)), list(range(-1, len(symbol) - 1))
        table = dict(zip(self.pair_keys.tolist(), self.wholes.tolist()))
        queue = []

        def look(i, j):
            if i >= 0 and j < len(symbol) and symbol[i] >= 0 and symbol[j] >= 0:
                whole = table.get(symbol[i] << 32 | symbol[j])
                if whole is not None:
                    heapq.heappush(queue, (int(self.rank[whole]), i, j, symbol[i], symbol[j], whole))

        for i in range(len(symbol) - 1):
            look(i, i + 1)
        gone = bytearray(len(symbol))
        while queue:
            _, i, j, left, right, whole = heapq.heappop(queue)
            if gone[i] or gone[j] or symbol[i] != left or symbol[j] != right:
                continue
            symbol[i], gone[j], after[i] = whole, 1, after[j]
            if after[i] < len(symbol):
                before[after[i]] = i
            look(before[i], i)
            look(i, after[i])
        left = np.array(symbol)[np.frombuffer(gone, np.uint8) == 0]
        return self.ids(left, left)[0].astype(np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of each text, with the end id."""
        end = np.int32(self.library.eos_id()).tobytes()
        if len(self.words) > MOST_KNOWN:
            self.words.clear()
        split = [WORDS.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        new = [w for w in set(chain.from_iterable(split)).difference(self.words)]
        short = [w for w in new if len(w) <= LONG_WORD]
        marked = [w.replace(" ", SPACE) for w in short]
        self.words |= zip(short, self.merge_words(marked) if short else ())
        long = {w: self.merge_long(w.replace(" ", SPACE)) for w in new if len(w) > LONG_WORD}
        known = (self.words | long if long else self.words).__getitem__
        ids = [b"".join(map(known, words)) + end for words in split]
        starts = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(starts, np.frombuffer(b"".join(ids), np.int32))


def portions(values: pa.Array, size: int = 500) -> Iterator[list]:
    """Values in lists of at most ``size``, so that long texts are not all in memory as Python objects."""
    for start in range(0, len(values), size):
        yield values.slice(start, size).to_pylist()


def encode(text: Column | str, model_file: str) -> Column:
    """The ids of a text, an array of ints, under the model in ``model_file`` (read once, here)."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces(model)
        for batch in batches:
            parts = [pieces.encode(texts) for texts in portions(batch)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return ids(text)


def decode(ids: Column | str, model_file: str) -> Column:
    """The text of an array of ids. Control ids have none; null ids give an empty text."""
    model = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            parts = [pa.array([library.decode(x) if x else "" for x in rows], pa.string())
                     for rows in portions(batch)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return text(ids)
