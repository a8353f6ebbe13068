"""Token-id files for training: every document's ids in ascending document order, packed in blocks.

A set of files is a Parquet folder.  Each row holds the ids of some consecutive whole documents as patched
frame-of-reference blocks (see ``packed_blocks``), with the documents' ids and lengths and the byte start of
every block.  Spark's writer commits them, so a lost executor leaves no half-written file.
"""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventgate.llm.batches import text_slices, texts_of
from eventgate.llm.word_tokens import load_encoder, read_word_tokenizer


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the ids to a new folder ``path``, ``end_id`` after each document.

    ``tokenizer_file`` is a JSON file of the tokenizers library that drops white space and case; no special tokens are
    added.  Null and empty texts have no ids but ``end_id``.  Documents with a null id come first; repeated
    ids stay as separate documents next to each other.  Other columns of ``docs`` are ignored.  An empty table
    gives a readable folder without documents.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(read_word_tokenizer(tokenizer_file))
    schema = T.StructType([
        T.StructField("shard", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("n_ids", T.LongType()), T.StructField("ids", T.ArrayType(docs.schema[id_col].dataType)),
        T.StructField("lengths", T.ArrayType(T.IntegerType())),
        T.StructField("block_starts", T.ArrayType(T.LongType())), T.StructField("blocks", T.BinaryType())])

    def encode(batches):
        import numpy as np
        import pyarrow as pa

        from eventgate.llm.packed_blocks import pack

        encoder, start, shard = load_encoder(shipped.value), 0, TaskContext.get().partitionId()
        for batch in text_slices(batches, "text"):
            values, lengths = encoder.token_ids(texts_of(batch, "text"))
            if end_id is not None:
                values, lengths = np.insert(values, np.cumsum(lengths), end_id), lengths + 1
            blocks, block_starts = pack(values)
            one = pa.array([0, batch.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([start], pa.int64()), pa.array([len(values)], pa.int64()),
                 pa.ListArray.from_arrays(one, batch.column("id")),
                 pa.ListArray.from_arrays(one, pa.array(lengths, pa.int32())),
                 pa.array([block_starts], pa.list_(pa.int64())), pa.array([blocks], pa.binary())],
                names=schema.names)
            start += len(values)

    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(encode, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per stored document: its id, ``start`` (the number of ids of all documents before it) and
    ``ids`` (little-endian unsigned 32-bit integers)."""
    stored = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written partition, so small at any size of the corpus.
    offsets = stored.groupBy("shard").agg(F.sum("n_ids").alias("n")) \
        .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    schema = T.StructType([T.StructField("id", stored.schema["ids"].dataType.elementType),
                           T.StructField("start", T.LongType()), T.StructField("ids", T.BinaryType())])

    def decode(batches):
        import numpy as np
        import pyarrow as pa

        from eventgate.llm.packed_blocks import unpack

        for batch in batches:
            for i in range(batch.num_rows):
                lengths = batch.column("lengths")[i].values.to_numpy()
                starts = batch.column("block_starts")[i].values.to_numpy()
                values = unpack(batch.column("blocks")[i].as_py(), starts, int(lengths.sum()))
                ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
                ids = pa.Array.from_buffers(pa.large_binary(), len(lengths),
                                            [None, pa.py_buffer(4 * ends), pa.py_buffer(values)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[i].values, pa.array(batch.column("start")[i].as_py() + ends[:-1]),
                     ids.cast(pa.binary())], names=schema.names)

    return stored.join(F.broadcast(offsets), "shard") \
        .select("ids", "lengths", "block_starts", "blocks", (F.col("start") + F.col("offset")).alias("start")) \
        .mapInArrow(decode, schema).withColumnRenamed("id", id_col)
