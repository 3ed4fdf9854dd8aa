"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots:
near vectors see them in nearly the same order. The index keeps, per block of
vectors, one inverted file for each pivot with the place that the pivot takes
in each vector's order. A query reads the files of its own nearest pivots,
which gives the footrule distance (the sum of differences in place) to all
vectors of the block; the best of them are reranked by exact inner product.

Blocks of vectors and blocks of queries meet in tasks of bounded size, and a
task returns only its best hits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import stored

HITS = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """False for null and zero vectors and those with null or non-finite components."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0), F.lit(False))


def choose_pivots(vectors: DataFrame, n: int) -> np.ndarray:
    """``n`` different vectors of the most frequent length, the first by a hash of the id.

    That is a bounded, repeatable sample.
    """
    width = F.size("embedding")
    usual = vectors.groupBy(width.alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual is None:
        return np.zeros((0, 0))
    rows = (vectors.where(width == usual["width"]).select("embedding", F.xxhash64("vec_id").alias("draw"))
            .orderBy("draw", "embedding").limit(4 * n).collect())
    pivots = np.unique(np.array([r["embedding"] for r in rows], np.float64), axis=0)
    return np.random.default_rng(0).permutation(pivots)[:n]


def build_index(vectors: DataFrame, pivots: np.ndarray, prefix: int) -> DataFrame:
    """``vec_id``, ``vector`` (raw floats) and ``places``: one byte per pivot.

    The nearest pivot has place 0; pivots beyond the nearest ``prefix`` all
    have place ``prefix``. Vectors of another length than the pivots drop out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, data = batch.column("vec_id"), batch.column("embedding")
            fits = np.flatnonzero(data.value_lengths().to_numpy() == pivots.shape[1])
            flat = data.take(pa.array(fits)).flatten().to_numpy(zero_copy_only=False)
            v = flat.reshape(len(fits), pivots.shape[1])
            near = np.argsort(-(v @ pivots.T), axis=1, kind="stable")[:, :prefix]
            places = np.full((len(fits), len(pivots)), prefix, np.uint8)
            np.put_along_axis(places, near, np.arange(near.shape[1], dtype=np.uint8)[None], axis=1)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(fits)), pa.array([x.tobytes() for x in v], pa.binary()),
                 pa.array([x.tobytes() for x in places], pa.binary())], names=["vec_id", "vector", "places"])
    return vectors.select("vec_id", "embedding").mapInArrow(run, "vec_id long, vector binary, places binary")


def search_block(queries: pd.DataFrame, vectors: pd.DataFrame, kind: str, pivots: int, prefix: int,
                 k: int, share: float, least: int) -> pd.DataFrame:
    """Best ``k`` vectors of one block for each query of one block.

    Of equal vectors only the ``k + 1`` smallest ids can answer a query, which
    may be one of them. The others make no room scarce for different vectors.
    """
    unpack = lambda column, dtype: np.frombuffer(b"".join(column), dtype).reshape(len(column), -1)
    rerank = max(least, int(share * len(vectors)))
    vectors = vectors.drop_duplicates(["vec_id", "vector"]).sort_values("vec_id")
    vectors = vectors[vectors.groupby("vector", sort=False).cumcount() <= k]
    ids, asked = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    v, q = (unpack(x["vector"], kind).astype(np.float64) for x in (vectors, queries))
    files = np.ascontiguousarray(unpack(vectors["places"], np.uint8).T).astype(np.int16)
    orders = unpack(queries["places"], np.uint8)
    position = np.arange(len(ids))
    out = []
    for i in range(len(asked)):
        # Places not read differ by a constant from what the files of the query's pivots correct.
        footrule = np.zeros(len(ids), np.int16)
        for pivot in np.flatnonzero(orders[i] < prefix):
            place = files[pivot]
            footrule += np.abs(place - orders[i, pivot]) + place - prefix
        # Equal distances go by position, which follows the ids.
        best = (np.argpartition(footrule.astype(np.int64) * len(ids) + position, rerank - 1)[:rerank]
                if rerank < len(ids) else position)
        best = np.sort(best[ids[best] != asked[i]])
        scores = np.einsum("ij,j->i", v[best], q[i])
        top = np.argsort(-scores, kind="stable")[:k]
        out.append(pd.DataFrame({"query_id": asked[i], "vec_id": ids[best[top]], "score": scores[top]}))
    return pd.concat(out)


def nearest(vectors: DataFrame, queries: Column, k: int = 20, pivots: int = 128, prefix: int = 64,
            share: float = 0.2, least: int = 512, block_vectors: int = 8192, block_queries: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each row where ``queries`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``. Nearness is the inner product
    in double precision, ties go to the smaller id, and a query's own id never
    answers it. Of each block the best ``share`` by footrule, and at least
    ``least`` vectors, are compared exactly.
    """
    kind = {"float": "<f4", "double": "<f8"}[vectors.schema["embedding"].dataType.elementType.typeName()]
    valid = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    chosen = choose_pivots(valid, pivots)
    spark = vectors.sparkSession
    if not len(chosen):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    prefix = min(prefix, len(chosen))
    index = stored(build_index(valid, chosen, prefix), "permutation-index")
    asked = index.where(queries)
    n_blocks, n_queries = (max(1, -(-x.count() // most)) for x, most in
                           ((index, block_vectors), (asked, block_queries)))
    part = lambda n, name: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(name)
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    left = index.select("*", part(n_blocks, "block"), every(n_queries, "team"))
    right = asked.select(F.col("vec_id").alias("query_id"), "vector", "places", part(n_queries, "team"),
                         every(n_blocks, "block"))

    def run(v: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        if not len(v) or not len(q):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(q, v, kind, len(chosen), prefix, k, share, least)

    hits = left.groupBy("block", "team").cogroup(right.groupBy("block", "team")).applyInPandas(run, HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
