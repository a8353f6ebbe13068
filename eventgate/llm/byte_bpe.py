"""Byte-level BPE: texts to token ids and back, from a rank file alone.

A sentencepiece BPE model is written straight from the vocabulary: every byte has a printable character of
its own, a token is the string of its bytes' characters, and its score is its negated rank, so that the
library merges pairs in rank order.  Normalisation is the identity.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventgate.llm.batches import PieceCache, text_slices, texts_of

# Bytes become 256 characters that are neither white space nor special to sentencepiece.
BYTE_CHARACTERS = {byte: 0x4E00 + byte for byte in range(256)}
UNKNOWN = "<unk>"


def byte_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_CHARACTERS)


def read_ranks(path: str) -> list[bytes]:
    """Tokens in rank order from lines of base64 token and rank.  Ranks must run from 0 without gaps."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(tokens) != list(range(len(pairs))):
        raise ValueError(f"{path}: ranks have gaps or repeat")
    return [tokens[rank] for rank in range(len(pairs))]


def _varint(number: int) -> bytes:
    out = bytearray()
    while number > 127:
        out.append(number & 127 | 128)
        number >>= 7
    return bytes([*out, number])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: an integer, a 32-bit float or a length-delimited value."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece model whose piece ids are the ranks; the unknown piece comes last."""
    pieces = [_field(1, _field(1, byte_characters(token).encode()) + _field(2, float(-rank)))
              for rank, token in enumerate(tokens)]
    unknown = _field(1, _field(1, UNKNOWN.encode()) + _field(2, 0.0) + _field(3, 2))
    # Trainer: model type BPE; ids of the unknown, begin, end and padding pieces (the last three are absent).
    absent = (1 << 64) - 1
    trainer = _field(3, 2) + _field(40, len(tokens)) + b"".join(_field(n, absent) for n in (41, 42, 43))
    # Normaliser: identity, no dummy prefix, white space neither removed nor escaped.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join([*pieces, unknown, _field(2, trainer), _field(3, normalizer)])


def encode_texts(docs: DataFrame, ranks_file: str, pattern: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``ids``, the token ids of its whole text.

    ``pattern`` splits a text into pre-tokens, which are encoded separately; characters outside every match
    are not encoded.  A pre-token that is itself in the vocabulary is that token.  No special tokens are used.

    A null or empty text has no ids.  Null document ids and repeated rows are kept, an empty table gives an
    empty result, and other columns of ``docs`` are ignored.
    """
    tokens = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType),
                           T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches):
        import numpy as np
        import pyarrow as pa
        import regex
        import sentencepiece

        split = regex.compile(pattern).findall
        whole = {token: np.array([rank], np.int32).tobytes() for rank, token in enumerate(tokens.value)}
        processor = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens.value))

        def merge(pieces: list[str]) -> list[bytes]:
            data = [piece.encode() for piece in pieces]
            found = [whole.get(each) for each in data]
            rest = [i for i, ids in enumerate(found) if ids is None]
            for i, ids in zip(rest, processor.encode([byte_characters(data[i]) for i in rest], num_threads=1)):
                found[i] = np.array(ids, np.int32).tobytes()
            return found

        cache = PieceCache(merge)
        for batch in text_slices(batches, "text"):
            pieces = [split(text) for text in texts_of(batch, "text")]
            ids_of = cache.lookup(pieces)
            rows = [b"".join(map(ids_of, each)) for each in pieces]
            ends = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids], names=["id", "ids"])

    encoded = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, schema)
    return encoded.withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks_file: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """``encoded`` with ``out_col``: the bytes that the token ids of each row stand for.

    Null or empty ids give empty bytes.  An id outside the vocabulary, or null, fails the job: its bytes are
    not known.
    """
    tokens = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))

    @F.pandas_udf(T.BinaryType())
    def decode(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bytes_of = dict(enumerate(tokens.value)).__getitem__
        for column in columns:
            yield column.map(lambda ids: b"".join(map(bytes_of, ids.tolist())), na_action="ignore").fillna(b"")

    return encoded.withColumn(out_col, decode(F.col(ids_col)))
