"""Short codes for vectors: one codebook entry per part, fitted in exact integers.

Components become integers, vectors are cut into parts, and each part is replaced
by the number of the nearest entry of its part's codebook.  All distances are
exact, so codes do not depend on the machine, the partitioning or the order of
additions.  Dot products run as floating-point matrix products: the integers are
broken into limbs so small that every product sum stays below 2^53, and the
products of limbs are put together in 64-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagegauge.llm.tables import written

PARTS, ENTRIES, ROUNDS = 8, 16, 6

#: A component x becomes floor(SCALE * x).
SCALE = 4096


def _limbs(a: np.ndarray, bits: int) -> list[np.ndarray]:
    """Limbs of ``bits`` bits, lowest first; the highest one carries the sign."""
    found = []
    while a.size and np.abs(a).max() >= 1 << bits:
        found.append((a & ((1 << bits) - 1)).astype(np.float64))
        a = a >> bits
    return [*found, a.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of integer matrices, without rounding."""
    bits = (53 - math.ceil(math.log2(max(1, a.shape[1])))) // 2
    total = np.zeros((len(a), len(b)), dtype=np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(parts: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry of every part, and the squared distance to it.

    ``parts`` has the axes vector, part, component, ``codebooks`` part, entry,
    component.  Ties go to the lower number.
    """
    codes = np.empty(parts.shape[:2], dtype=np.int64)
    errors = np.empty(parts.shape[:2], dtype=np.int64)
    for p, entries in enumerate(codebooks):
        own = np.ascontiguousarray(parts[:, p])
        apart = (own**2).sum(axis=1)[:, None] - 2 * exact_products(own, entries) + (entries**2).sum(axis=1)
        codes[:, p] = apart.argmin(axis=1)
        errors[:, p] = np.take_along_axis(apart, codes[:, p, None], axis=1)[:, 0]
    return codes, errors


def integer_vectors(df: DataFrame, vector: str = "embedding", parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """Rows that can be coded, with ``components`` as integers in place of the vector.

    Left out are vectors that are null or hold a null or non-finite component,
    and those of another length than most.  Zeros fill up a length that is no
    multiple of ``parts``.  Components whose squares would not fit 64 bits count
    as the largest that do.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = df.where(finite & (F.size(vector) > 0))
    lengths = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    n = lengths["n"] if lengths else parts
    width = -(-n // parts)
    most = float(1 << ((60 - math.ceil(math.log2(width))) // 2 - 1))
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-most), F.least(F.lit(most), x.cast("double") * scale))))
    padded = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), width * parts - n))
    return rows.where(F.size(vector) == n).withColumn("components", padded).drop(vector)


def _parts(components: pa.Array, parts: int) -> np.ndarray:
    return components.flatten().to_numpy(zero_copy_only=False).reshape(len(components), parts, -1)


def fit_codebooks(vectors: DataFrame, order: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES,
                  rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (axes part, entry, component) for a table of :func:`integer_vectors`.

    They start as the parts of the first vectors by ``order``.  In each round
    every part joins its nearest entry, and each entry with parts becomes their
    mean, rounded down.  Tasks send only sums per entry.
    """
    first = [r[0] for r in vectors.orderBy(order, "components").limit(entries).select("components").collect()]
    if not first:
        return np.zeros((parts, 0, 0), dtype=np.int64)
    codebooks = np.array(first, dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], now: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros_like(now), np.zeros(now.shape[:2], dtype=np.int64)
            for batch in batches:
                if batch.num_rows:
                    own = _parts(batch.column(0), parts)
                    codes = nearest_entries(own, now)[0]
                    for p in range(parts):
                        np.add.at(total[p], codes[:, p], own[:, p])
                        count[p] += np.bincount(codes[:, p], minlength=now.shape[1])
            p, e, i = (x.ravel() for x in np.indices(now.shape))
            yield pa.record_batch({"part": p, "entry": e, "place": i, "total": total.ravel(), "n": count[p, e]})

        found = (vectors.select("components").mapInArrow(sums, "part long, entry long, place long, total long, n long")
                 .groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
                 .where("n > 0").toPandas())
        codebooks = codebooks.copy()
        codebooks[found["part"], found["entry"], found["place"]] = found["total"] // found["n"]
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Adds the ``codes`` of every vector and its ``error``, the squared distance to what they stand for."""
    parts = len(codebooks)

    @F.pandas_udf("codes array<int>, error long")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = np.array(batch.to_list(), dtype=np.int64).reshape(len(batch), parts, -1 if len(batch) else 1)
            codes, errors = nearest_entries(own, codebooks) if len(batch) else (own, own)
            yield pd.DataFrame({"codes": list(codes.astype(np.int32)), "error": errors.reshape(len(batch), -1).sum(axis=1)})

    return vectors.withColumn("__near", nearest("components")).select(
        *[c for c in vectors.columns if c != "components"], "__near.*")


def compress_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors of a table, and the codebooks fitted on them."""
    vectors = written(integer_vectors(df, vector), "integer-vectors")
    codebooks = fit_codebooks(vectors, key)
    return encode_vectors(vectors, codebooks), codebooks
