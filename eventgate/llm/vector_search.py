"""Exact nearest vectors by integer inner product, over bit-sliced blocks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors per index block and queries per block; a task holds one of each at a time.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 2048
# Components stay below this, so that inner products fit 64 bits.
COMPONENT_LIMIT = 1 << 26


def _blocks(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows gathered in blocks of about ``size`` by a hash of their id, and the number of blocks."""
    count = max(1, math.ceil(vectors.count() / size))
    return vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(name)) \
        .agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias(f"{name}_rows")), count


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the largest inner products: ``query_id``,
    ``rank`` from 1, the id and ``score``.

    Components x count as floor(scale * x).  A query never finds a row with its own id; equal scores rank by the
    smaller id.  Vectors that are null or hold null or non-finite components take no part, nor do rows without an
    id; of rows that share an id, the least vector counts.  Vectors are only compared with queries of the same
    length.  Components from 2^26 after scaling fail the job, as scores might not fit 64 bits.

    Every block of queries meets every block of vectors in a task of its own, so neither table is ever held whole.
    """
    def whole(rows: DataFrame) -> DataFrame:
        usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        scaled = F.transform(vector_col, lambda x: F.when(
            F.abs(x.cast("double") * scale) < COMPONENT_LIMIT, F.floor(x.cast("double") * scale).cast("int"))
            .otherwise(F.raise_error(F.lit("a component is too large")).cast("int")))
        return rows.where(F.col(id_col).isNotNull() & usable & (F.size(vector_col) > 0)) \
            .select(F.col(id_col).cast("long").alias("id"), scaled.alias("vector")) \
            .groupBy("id").agg(F.min("vector").alias("vector"))

    found_blocks, n_found = _blocks(whole(vectors), BLOCK_ROWS, "found")
    asked_blocks, n_asked = _blocks(whole(queries), BLOCK_QUERIES, "asked")
    keys = ["found", "asked"]
    pairs = found_blocks.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1)))) \
        .repartition(n_found * n_asked, *keys) \
        .join(asked_blocks.withColumn("found", F.explode(F.sequence(F.lit(0), F.lit(n_found - 1))))
              .repartition(n_found * n_asked, *keys), keys)

    def search(batches):
        import numpy as np
        import pyarrow as pa

        from eventgate.llm.bit_slices import BitSlices

        def by_length(rows: pa.StructArray):
            """Ids and vectors, for each length of vector."""
            ids, vectors = rows.field("id").to_numpy(), rows.field("vector")
            lengths = vectors.value_lengths().to_numpy()
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                yield length, ids[own], vectors.take(pa.array(own)).flatten().to_numpy().astype(np.int64).reshape(-1, length)

        for batch in batches:
            for i in range(batch.num_rows):
                indexes = {length: BitSlices(ids, rows) for length, ids, rows in by_length(batch.column("found_rows")[i].values)}
                for length, ids, rows in by_length(batch.column("asked_rows")[i].values):
                    if length in indexes:
                        found = [indexes[length].search(*query, k) for query in zip(ids.tolist(), rows)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.repeat(ids, [len(each) for each, _ in found])),
                             pa.array(np.concatenate([each for each, _ in found])),
                             pa.array(np.concatenate([scores for _, scores in found]))],
                            names=["query_id", "id", "score"])

    best = pairs.select("found_rows", "asked_rows").mapInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
