"""Encoding with a word tokenizer (one that drops white space) by distinct words.

White space is a safe boundary for such a tokenizer: no token spans it, so a text has the tokens of its blank-separated
pieces in order, however long it is.  A worker encodes each distinct piece once, many at a time, and numbers the pieces, so that
the ids of a text are looked up for all its pieces together.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np

from eventgate.llm.merge_rounds import MergePairs

# Stands between pieces that are encoded in one call; pieces that hold it are encoded alone.
SEPARATOR = "¦"
PIECES_PER_CALL = 256
# Distinct pieces that a worker remembers, at some 150 bytes each; beyond that it starts anew.
KNOWN_PIECES = 800_000
# A capital before a character beyond ASCII, which may be or lead to a combining mark.  The tokenizer composes characters
# before it drops case, and some small letters compose with a mark that their capital does not compose with.
MARKED_CAPITAL = re.compile(rb"[A-Z](?=[\x80-\xff])")


def read_word_tokenizer(path: str) -> bytes:
    """The bytes of a tokenizers JSON file, for shipping to tasks.

    Raises ValueError when the tokenizer keeps white space or tells upper from lower case, as pieces could then not be
    encoded apart.
    """
    with open(path, "rb") as file:
        data = file.read()
    encode = load_tokenizer(data).encode
    ids = [encode(text, add_special_tokens=False).ids for text in ("up  To\nit., so", "up", "to", "it", ".,", "so", " ")]
    if ids[0] != sum(ids[1:6], []) or ids[6]:
        raise ValueError(f"{path}: a tokenizer that drops white space and case is needed")
    return data


@lru_cache(maxsize=1)
def load_tokenizer(data: bytes):
    """The tokenizer without truncation or padding, on one thread: Spark runs a task per core already.  A Python worker
    loads it once for all its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(data)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_pieces(tokenizer, separator: list[int], pieces: list[bytes]) -> list[np.ndarray]:
    """The ids of each piece, encoding many pieces in one call."""
    texts = [piece.decode() for piece in pieces]
    calls = [texts[start:start + PIECES_PER_CALL] for start in range(0, len(texts), PIECES_PER_CALL)]
    together = tokenizer.encode_batch_fast([f" {SEPARATOR} ".join(call) for call in calls], add_special_tokens=False)
    out, width = [], len(separator)
    for call, encoding in zip(calls, together):
        ids = np.array(encoding.ids, "<u4")
        here = np.ones(max(0, len(ids) - width + 1), bool)
        for shift, token in enumerate(separator):
            here &= ids[shift:len(ids) - width + 1 + shift] == token
        cuts = np.flatnonzero(here)
        if len(cuts) == len(call) - 1:
            out += [ids[a:b] for a, b in zip([0, *(cuts + width).tolist()], [*cuts.tolist(), len(ids)])]
        else:  # a piece holds the separator itself
            out += [np.array(each.ids, "<u4") for each in tokenizer.encode_batch_fast(call, add_special_tokens=False)]
    return out


# The UTF-8 bytes of small Latin letters up to U+00FF, which neither normalisation nor case changes unless a combining mark
# follows.  No other character consists of these bytes alone.
PLAIN_BYTES = np.zeros(256, bool)
PLAIN_BYTES[[*string.ascii_lowercase.encode(), 0xC3, *range(0x9F, 0xB7), *range(0xB8, 0xC0)]] = True


# A full stop or comma at the end of a word is a token of its own.
WORD_ENDS = np.zeros(256, bool)
WORD_ENDS[[*b".,"]] = True


class PlainWords:
    """Encodes words of small Latin letters, the bulk of most texts, by merging all of them together.  A full stop or comma
    may follow a word."""

    def __init__(self, tokenizer):
        from tokenizers.pre_tokenizers import ByteLevel

        model = json.loads(tokenizer.to_str())["model"]
        ids, end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.letters, self.last_letters = (np.zeros(256, np.int32) for _ in range(2))
        # The tokenizer writes each byte of a word as a character of its own.
        as_characters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        for letter in [*string.ascii_lowercase, *".,", *map(chr, range(0xDF, 0x100))]:
            for byte, character in zip(letter.encode(), as_characters(letter)[0][0]):
                self.letters[byte], self.last_letters[byte] = ids[character], ids[character + end]
        rank = np.full(max(ids.values()) + 1, len(model["merges"]), np.int32)
        pairs = {}
        for order, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merged = ids[left + right]
            pairs[ids[left], ids[right]] = merged
            if rank[merged] < order:
                raise ValueError("a tokenizer with one merge for each token is needed")
            rank[merged] = order
        self.pairs = MergePairs(pairs, rank)

    def encode(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words together, and how many each has.  ``data`` holds the bytes of the words, each of ``sizes``."""
        ends = np.cumsum(sizes)
        last = np.zeros(len(data), bool)
        last[ends - 1] = True
        last[ends[WORD_ENDS[data[ends - 1]]] - 2] = True
        at, ids = self.pairs.merge(np.where(last, self.last_letters[data], self.letters[data]), last)
        return ids.astype("<u4"), np.diff(np.searchsorted(at, ends), prepend=0)


@lru_cache(maxsize=1)
def load_plain_words(data: bytes) -> PlainWords:
    return PlainWords(load_tokenizer(data))


class WordEncoder:
    """Token ids of texts, piece by piece."""

    def __init__(self, data: bytes, result: Callable[[np.ndarray], object] = np.asarray):
        """``result`` makes what :meth:`encode` returns for a piece from its ids."""
        self.tokenizer, self.plain, self.result = load_tokenizer(data), load_plain_words(data), result
        self.special = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.separator = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        # A piece that is looked up for the first time gets the next number.
        self.numbers = defaultdict(count().__next__)
        # Where the ids of each numbered piece start in ``ids``, and how many there are.
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<u4")

    def learn(self, pieces: list[bytes]) -> None:
        """Adds the ids of newly numbered pieces: plain words merged together, the others by the library."""
        lengths = np.array([len(piece) for piece in pieces])
        data = np.frombuffer(b"".join(pieces), np.uint8)
        plain, ends = PLAIN_BYTES[data], np.cumsum(lengths)
        plain[ends - 1] |= WORD_ENDS[data[ends - 1]]
        simple = np.logical_and.reduceat(plain, ends - lengths)
        merged, merged_sizes = self.plain.encode(data[np.repeat(simple, lengths)], lengths[simple])
        others = encode_pieces(self.tokenizer, self.separator, [pieces[i] for i in np.flatnonzero(~simple).tolist()])
        sizes = np.concatenate([merged_sizes, [len(ids) for ids in others]]).astype(np.int64)
        order = np.concatenate([np.flatnonzero(simple), np.flatnonzero(~simple)])
        placed = np.empty((2, len(pieces)), np.int64)
        placed[:, order] = len(self.ids) + np.cumsum(sizes) - sizes, sizes
        self.starts, self.sizes = np.concatenate([self.starts, placed[0]]), np.concatenate([self.sizes, placed[1]])
        self.ids = np.concatenate([self.ids, merged, *others])

    def pieces(self, text: str) -> list[bytes]:
        data = text.encode()
        folded = data.lower()
        # Special strings count only as they are written, so texts that may hold one keep their case and punctuation.
        if any(token in folded for token in self.special):
            return [*filter(None, data.split(b" "))]
        if not data.isascii():
            kept = bytearray(folded)
            for capital in MARKED_CAPITAL.finditer(data):
                kept[capital.start()] = data[capital.start()]
            folded = bytes(kept)
        return folded.split()

    def look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the pieces of all texts, in order, and how many pieces each text has."""
        if len(self.numbers) > KNOWN_PIECES:
            self.forget()
        pieces = [self.pieces(text) for text in texts]
        amounts = np.array([len(each) for each in pieces], np.int64)
        found = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(pieces)), np.int64, amounts.sum())
        new = len(self.numbers) - len(self.starts)
        if new:
            self.learn([*islice(reversed(self.numbers), new)][::-1])
        return found, amounts

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of ids of each text."""
        found, amounts = self.look_up(texts)
        ends = np.concatenate([[0], np.cumsum(self.sizes[found])])[np.cumsum(amounts)]
        return np.diff(ends, prepend=0)

    def token_ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has."""
        found, amounts = self.look_up(texts)
        sizes = self.sizes[found]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[found] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.cumsum(amounts)], prepend=0)

    def encode(self, texts: list[str]) -> Iterator[Iterator]:
        """For each text the results of its pieces, in order."""
        found, amounts = self.look_up(texts)
        return (map(self.result, (self.ids[self.starts[i]:self.starts[i] + self.sizes[i]] for i in each))
                for each in np.split(found, np.cumsum(amounts)[:-1]))


@lru_cache(maxsize=1)
def load_encoder(data: bytes) -> WordEncoder:
    """The encoder of a Python worker, which keeps what it has learned for the worker's next tasks."""
    return WordEncoder(data)
