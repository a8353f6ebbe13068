"""Encoding and decoding with a sentencepiece BPE model, by merge rounds over flat arrays.

The distinct words of many texts form one array of symbols.  In every round each word looks for its best pair of
neighbours and merges it, all words at once; finished words leave the array, and the rounds end when no pair is left.
A blank starts a word, because no piece of such a model holds a blank behind another character.
"""

from __future__ import annotations

import codecs
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventgate.llm.batches import PieceCache, text_slices, texts_of
from eventgate.llm.merge_rounds import MergePairs

BLANK = "▁"  # what sentencepiece writes for a blank
# Each byte that is no part of a character decodes to one replacement character.
codecs.register_error("each-byte", lambda error: ("�" * (error.end - error.start), error.end))


class PieceModel:
    """Pieces, merge ranks and the tables that the merge rounds look up.

    Raises ValueError for a model without byte fallback or with pieces that span words.
    """

    def __init__(self, data: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=data)
        size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        control = [i for i in range(size) if library.is_control(i) or library.is_unknown(i)]
        byte_ids = [i for i in range(size) if library.is_byte(i)]
        self.ids = {piece: i for i, piece in enumerate(pieces)}
        for i in (*control, *byte_ids):
            del self.ids[pieces[i]]
        if len(byte_ids) != 256 or any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in self.ids):
            raise ValueError("a BPE model with byte fallback and without pieces that span words is needed")
        self.begin, self.end = library.bos_id(), library.eos_id()
        self.byte_ids = np.array(byte_ids, np.int32)

        # What an id decodes to; control pieces are invisible, and the unknown piece has a text of its own.
        self.texts = [piece.replace(BLANK, " ").encode() for piece in pieces]
        for byte, i in enumerate(byte_ids):
            self.texts[i] = bytes([byte])
        for i in control:
            self.texts[i] = library.decode([i]).encode()
        self.starts_blank = np.array([piece.startswith(BLANK) for piece in pieces])
        self.visible = np.array([bool(text) for text in self.texts])

        # Lower ranks merge first; equal scores share a rank.
        scores = np.array([-library.get_score(i) for i in range(size)])
        rank = np.unique(scores, return_inverse=True)[1].astype(np.int32)
        self.character = np.full(0x110000, -1, np.int32)
        pairs, neighbours = {}, set()
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.character[ord(piece)] = i
            for cut in range(1, len(piece)):
                neighbours.add(ord(piece[cut - 1]) << 21 | ord(piece[cut]))
                left, right = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left, right] = i
        self.pairs = MergePairs(pairs, rank)
        self.neighbours = np.array(sorted(neighbours), np.int64)

        # Line breaks stand alone unless a longer piece holds them.  A long run of blanks falls into pieces of the
        # longest run, from the left.
        self.breaks = not any("\n" in piece for piece in self.ids if len(piece) > 1)
        longest = max((len(piece) for piece in self.ids if not piece.strip(BLANK)), default=1)
        alone = np.frombuffer(self.merge_words([BLANK * longest])[0], "<u4")
        self.blank_run = longest if len(alone) == 1 else None

    def split(self, text: str) -> list[str]:
        """The words of a text with their leading blanks, as they can be encoded apart."""
        if not text:
            return []
        marked = f" {text.replace(BLANK, ' ')}".replace(" ", f" {BLANK}")
        if f"{BLANK} {BLANK}" in marked:
            marked = re.sub(f"(?: {BLANK}){{2,}}", self._blanks, marked)
        if self.breaks:
            marked = marked.replace("\n", " \n ")
        return marked.split(" ")

    def _blanks(self, found: re.Match) -> str:
        # The last blank stays with the word behind it, which may take it.
        count = len(found[0]) // 2
        whole = (count - 1) // self.blank_run if self.blank_run else 0
        return f" {BLANK * self.blank_run}" * whole + " " + BLANK * (count - whole * self.blank_run) if whole \
            else " " + BLANK * count

    def merge_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        symbols = self.character[codes]
        # Characters without a piece become their bytes' pieces, which never merge.
        unknown = symbols < 0
        widths = np.where(unknown, 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000), 1)
        symbols = np.repeat(symbols, widths)
        data = codes[unknown].astype("<u4").tobytes().decode("utf-32-le").encode()
        symbols[np.repeat(unknown, widths)] = self.byte_ids[np.frombuffer(data, np.uint8)]

        word = np.repeat(np.repeat(np.arange(len(words)), [len(each) for each in words]), widths)
        # Characters that stand together in no piece never merge, so a word falls apart between them.
        together = np.isin(codes[:-1] << 21 | codes[1:], self.neighbours)
        last = np.ones(len(symbols), bool)
        last[np.cumsum(widths)[:-1] - 1] = ~together
        last[:-1] |= word[:-1] != word[1:]

        at, ids = self.pairs.merge(symbols, last)
        counts = np.bincount(word[at], minlength=len(words))
        flat = ids.astype("<u4").tobytes()
        ends = (4 * np.cumsum(counts)).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def decode(self, ids: bytes) -> str:
        """The text of ids; the blank that encoding puts in front of a text is taken off again."""
        numbers = np.frombuffer(ids, "<u4")
        # Bytes on the two sides of an invisible piece make no character together.
        runs = np.split(numbers, np.flatnonzero(~self.visible[numbers]))
        text = "".join([b"".join(map(self.texts.__getitem__, run.tolist())).decode("utf-8", "each-byte") for run in runs])
        seen = numbers[self.visible[numbers]][:1]
        return text[int(len(seen) and self.starts_blank[seen[0]]):]


@lru_cache(maxsize=2)
def load_model(data: bytes) -> PieceModel:
    """A Python worker builds the tables once for all its tasks."""
    return PieceModel(data)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        data = file.read()
    load_model(data)
    return data


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                  ends: bool = True) -> DataFrame:
    """One row per row of ``docs``: its id and ``ids``, the token ids as little-endian unsigned 32-bit integers, with the
    begin and end ids if ``ends``.

    Null counts as an empty text, which has no ids but those two.  Repeated rows are encoded each, an empty table gives
    no rows, and other columns are ignored.
    """
    data = read_model(model_path)

    def encode(batches):
        import pyarrow as pa

        model = load_model(data)
        known = PieceCache(model.merge_words)
        begin, end = (np.array([i], "<u4").tobytes() if ends else b"" for i in (model.begin, model.end))
        for batch in text_slices(batches, "text"):
            words = [model.split(text) for text in texts_of(batch, "text")]
            ids = known.lookup(words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([begin + b"".join(map(ids, each)) + end for each in words], pa.binary())],
                names=[id_col, "ids"])

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("ids", T.BinaryType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Adds ``decoded``, the text of the token ids in ``ids_col``; null ids give an empty text."""
    data = read_model(model_path)
    schema = T.StructType([*(field for field in encoded.schema if field.name != "decoded"),
                           T.StructField("decoded", T.StringType())])

    def decode(batches):
        import pyarrow as pa

        model = load_model(data)
        for batch in text_slices(batches, ids_col):
            texts = [model.decode(ids or b"") for ids in batch.column(ids_col).to_pylist()]
            columns = [batch.column(field.name) for field in schema[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=schema.names)

    return encoded.mapInArrow(decode, schema)
