"""Nearest neighbours by inner product along shifted space-filling curves.

Vectors are projected to a few dimensions in several random ways; in each, a
shifted Hilbert curve puts them in order, so that near vectors often have near
keys.  Spark range-partitions every ordering into blocks; a query meets the
vectors of its own and the neighbouring blocks, and the exact inner products of
all orderings are merged.  Own blocks come first: their results tell which
vectors of the neighbouring blocks can still matter.  How many neighbouring blocks are needed is measured
against brute force on a sample of queries, since it depends on how clustered
the vectors are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagegauge.llm.tables import with_computed, written

ORDERINGS = 10
DIMENSIONS, BITS = 8, 6

#: Vectors in a block, on average.
BLOCK_VECTORS = 4096

#: Queries on which the search is measured, and the share of true neighbours
#: within reach that it must attain there.
SAMPLE_QUERIES = 100
TARGET_RECALL = 0.96

SEED = 8


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of integer coordinates along the Hilbert curve.

    Undoes the curve's rotations from the coarsest bit down, turns the result
    from Gray code into binary, and interleaves the bits.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            high = (axis >> level) & 1 == 1
            swapped = np.where(high, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(high, low, swapped)
            if axis is not x[0]:
                axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    keys = np.zeros(x.shape[1], dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = (keys << 1) | ((axis >> level) & 1)
    return keys


def curve_keys(vectors: np.ndarray, longest: float, orderings: int) -> np.ndarray:
    """The key of each vector (row) in each ordering (column).

    Vectors shorter than the longest get one more coordinate that makes them as
    long, so that a large inner product means a small distance.
    """
    unit = vectors / longest
    unit = np.hstack([unit, np.sqrt(np.maximum(0, 1 - (unit**2).sum(axis=1, keepdims=True)))])
    random = np.random.default_rng(SEED)
    keys = np.empty((len(unit), orderings), dtype=np.int64)
    for o in range(orderings):
        axes = random.standard_normal((unit.shape[1], min(DIMENSIONS, unit.shape[1])))
        spread = 1 / (1 + np.exp(-1.7 * np.sqrt(unit.shape[1]) * (unit @ np.linalg.qr(axes)[0])))
        shifted = (spread + random.random(axes.shape[1]) / 4) / 1.25
        keys[:, o] = hilbert_keys((shifted * (1 << BITS)).astype(np.int64), BITS)
    return keys


def usable_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` of rows that can take part.

    Left out are vectors that are null, zero, or hold a null or non-finite
    component, rows without a key, and vectors of another length than most.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = df.where(F.col(key).isNotNull() & finite & F.exists(F.col(vector), lambda x: x != 0))
    lengths = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(vector) == (lengths["n"] if lengths else 0)).select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
          at_least: np.ndarray | None = None) -> pd.DataFrame:
    """The ``k`` best of the vectors for each query, itself left out.

    ``at_least`` gives each query's lowest score of interest.
    """
    found, scores = [], []
    at_least = np.full(len(queries), -np.inf) if at_least is None else at_least
    for at in range(0, len(queries), 256):
        products = queries[at: at + 256] @ vectors.T
        products[query_ids[at: at + 256, None] == ids[None]] = -np.inf
        for row, bound in zip(products, at_least[at: at + 256], strict=True):
            top = np.flatnonzero((row >= bound) & (row > -np.inf))
            if len(top) > k:
                top = top[row[top] >= np.partition(row[top], -k)[-k]]
            top = top[np.lexsort((ids[top], -row[top]))][:k]
            found.append(ids[top])
            scores.append(row[top])
    return pd.DataFrame({"query_id": query_ids, "ids": pd.Series(found, dtype=object),
                         "scores": pd.Series(scores, dtype=object)})


_BEST = "query_id long, ids array<long>, scores array<double>"


def _pairs(best: DataFrame) -> DataFrame:
    return (best.select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("p"))
            .select("query_id", F.col("p.ids").alias("vec_id"), F.col("p.scores").alias("score")))


def _merged(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` best over all blocks and orderings, ranked."""
    pairs = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_neighbours(vectors: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """The true neighbours of a few queries, by comparing them with every vector."""
    query_ids, matrix = queries["id"].to_numpy(), _matrix(queries["vector"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield _best(query_ids, matrix, batch["id"].to_numpy(), _matrix(batch["vector"]), k)

    return _merged(_pairs(vectors.mapInPandas(compare, _BEST)), k)


def _reach(placed: DataFrame, truth: DataFrame) -> int:
    """Blocks to each side that hold the target share of the true neighbours."""
    blocks = placed.select("id", "ordering", "block")
    apart = (truth.select("query_id", "vec_id")
             .join(blocks.withColumnsRenamed({"id": "query_id", "block": "own"}), "query_id")
             .join(blocks.withColumnRenamed("id", "vec_id"), ["vec_id", "ordering"])
             .groupBy("query_id", "vec_id").agg(F.min(F.abs(F.col("own") - F.col("block"))).alias("apart"))
             .groupBy("apart").count().orderBy("apart").toPandas())
    share = apart["count"].cumsum() / max(1, apart["count"].sum())
    return int(apart["apart"][share >= TARGET_RECALL].min()) if len(apart) else 0


def nearest_neighbours(df: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
                       orderings: int = ORDERINGS, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query row.

    ``is_query`` selects the queries by a condition on ``id``.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and the exact ``score``; ties go to
    the smaller id.  Rows that repeat an id count once.
    """
    vectors = usable_vectors(df, key, vector)
    n, longest = vectors.agg(F.count("*"), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))))).first()

    @F.pandas_udf("array<long>")
    def keys(batch: pd.Series) -> pd.Series:
        return pd.Series(list(curve_keys(_matrix(batch), longest, orderings)), dtype=object)

    ordered = (with_computed(vectors, "keys", keys("vector"))
               .select("id", "vector", F.posexplode("keys").alias("ordering", "key")))
    blocks = orderings * max(1, -(-n // block_vectors))
    # equal vectors have equal keys; the hash lets them fill several blocks
    placed = written(ordered.repartitionByRange(blocks, "ordering", "key", F.xxhash64("id"))
                     .select("id", "vector", "ordering", F.spark_partition_id().alias("block")), "curves")
    sample = (vectors.where(is_query).dropDuplicates(["id"]).orderBy(F.xxhash64("id")).limit(SAMPLE_QUERIES).toPandas())
    reach = _reach(placed, written(exact_neighbours(vectors, sample, k), "truth")) if len(sample) else 0

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or block.empty:
            return pd.DataFrame({"query_id": [], "ids": [], "scores": []}, dtype=object)
        queries, block = queries.drop_duplicates("id"), block.drop_duplicates("id")
        return _best(queries["id"].to_numpy(), _matrix(queries["vector"]), block["id"].to_numpy(),
                     _matrix(block["vector"]), k, queries["at_least"].to_numpy())

    def found(queries: DataFrame) -> DataFrame:
        queries = queries.toDF(*queries.columns)  # tells its columns from those of the blocks
        return _pairs(queries.groupBy("ordering", "block").cogroup(placed.groupBy("ordering", "block"))
                      .applyInPandas(search, _BEST))

    queries = placed.where(is_query)
    best = _merged(found(queries.withColumn("at_least", F.lit(float("-inf")))), k)
    if reach:
        # neighbouring blocks only report what can still be among the k best, but for rounding
        best = written(best, "own-blocks")
        bounds = best.where(F.col("rank") == k).select(
            F.col("query_id").alias("id"), (F.col("score") - 1e-12 * longest**2).alias("bound"))
        near = F.explode(F.array_remove(F.sequence(F.lit(-reach), F.lit(reach)), 0))
        others = (queries.join(bounds, "id", "left").select("id", "vector", "ordering", "block", "bound", near.alias("by"))
                  .select("id", "vector", "ordering", (F.col("block") + F.col("by")).alias("block"),
                          F.coalesce("bound", F.lit(float("-inf"))).alias("at_least")))
        best = _merged(best.select("query_id", "vec_id", "score").union(found(others)), k)
    return best.select("query_id", "rank", "vec_id", "score")
