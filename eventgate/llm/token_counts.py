"""Token counts of whole texts, for budgeting and for finding texts beyond a context window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventgate.llm.batches import text_slices, texts_of
from eventgate.llm.word_tokens import load_encoder, read_word_tokenizer


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 2048) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens).

    ``tokenizer_file`` is a JSON file of the tokenizers library that drops white space and case.  Texts are encoded in
    Arrow batches balanced by bytes and cut at white space, which never changes the tokens; only lengths come
    back.  No begin, end or other special token is added; special strings inside a text are single tokens.

    A null text counts as empty (0 tokens).  Null ids and repeated rows are kept as they are, an empty table
    gives an empty result, and other columns of ``docs`` are ignored whatever their names.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(read_word_tokenizer(tokenizer_file))
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def count(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        encoder = load_encoder(shipped.value)
        for batch in text_slices(batches, "text"):
            counts = encoder.count(texts_of(batch, "text"))
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), sizes, pa.array(counts, pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(count, schema)
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
