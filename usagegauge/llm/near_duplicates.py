"""Near-duplicate documents by MinHash signatures and a Hamming join.

A document is the set of its word shingles.  Its signature holds 16 bits of each
of 30 minimum hashes, split into 6 chunks of 5 symbols.  If two signatures differ
in at most 11 symbols, some chunk differs in at most one (pigeonhole), so each
chunk is entered once per position left out and every such pair meets under some
key.  A pair of similarity 0.85 goes beyond that in about 2 of 100,000 cases.

Documents that meet form families; within a family all pairs are compared on
their full shingle sets, block by block, and only the links that join new
documents are kept.  Equal sets are one member, so exact copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagegauge.llm.components import connected_components
from usagegauge.llm.tables import written

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85

CHUNKS, SYMBOLS = 6, 5

#: Shingles of a block of documents; a pair of blocks is compared in one task.
BLOCK_SHINGLES = 1_000_000

_MIX = np.random.default_rng(85).integers(1, 2**63, size=SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_FACTORS = np.random.default_rng(86).integers(1, 2**63, size=CHUNKS * SYMBOLS, dtype=np.uint64) | np.uint64(1)
_SHIFT = np.uint64(32)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> _SHIFT)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    Words are separated by ASCII white space and compared without regard to the
    case of A-Z.  A text with fewer words than a shingle is one shingle; one
    without words (or null) has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total += _scramble(hashes[i: i + count] * _MIX[i])
    return np.unique(_scramble(total))


def signature_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys under which a document may meet its near duplicates."""
    lowest = np.array([_scramble(shingles * f).min() for f in _FACTORS])
    chunks = (lowest & np.uint64(0xFFFF)).reshape(CHUNKS, SYMBOLS)
    keys = np.zeros((CHUNKS, SYMBOLS), dtype=np.uint64)
    for left_out in range(SYMBOLS):
        kept = [s for s in range(SYMBOLS) if s != left_out]
        packed = sum(chunks[:, s] << np.uint64(16 * i) for i, s in enumerate(kept))
        keys[:, left_out] = _scramble(packed + _MIX[left_out] * np.arange(1, CHUNKS + 1, dtype=np.uint64))
    return keys.ravel().view(np.int64)


def _signed(df: DataFrame, text: str, key: str) -> DataFrame:
    """Set size, set digest and keys of every document."""
    @F.pandas_udf("n_shingles long, digest binary, keys array<long>")
    def signed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for t in texts:
                s = shingle_set(t)
                rows.append((len(s), xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None,
                             signature_keys(s) if len(s) else None))
            yield pd.DataFrame(rows, columns=["n_shingles", "digest", "keys"])

    return df.select(F.col(key).alias("id"), signed(F.col(text)).alias("s")).select("id", "s.*")


def linked_pairs(a: list[np.ndarray], b: list[np.ndarray] | None,
                 percent: int = SIMILARITY_PERCENT) -> list[tuple[int, int]]:
    """Links that connect what the similar pairs of two lists of sets connect.

    ``b`` None compares ``a`` with itself.  Positions in ``b`` count on from
    those of ``a``.  Every pair not yet connected is compared in full.
    """
    sets = a + (b or [])
    sizes = np.array([len(s) for s in sets])
    hashes, ids = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    group, links = np.arange(len(sets)), []
    present = np.zeros(len(hashes), dtype=np.int64)
    for i in range(len(a)):
        first = len(a) if b is not None else i + 1
        if first >= len(sets):
            break
        own = ids[starts[i]: starts[i] + sizes[i]]
        present[own] = 1
        common = np.add.reduceat(present[ids[starts[first]:]], starts[first:] - starts[first])
        present[own] = 0
        similar = 100 * common >= percent * (sizes[i] + sizes[first:] - common)
        for j in np.flatnonzero(similar) + first:
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                links.append((i, int(j)))
    return links


def _families(signed: DataFrame) -> DataFrame:
    """Members (one per distinct set) that share a key with others, by family."""
    members = signed.where("keys IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id"))
    keyed = (members.join(signed.select("id", "digest", "keys"), ["id", "digest"])
             .select("id", F.explode("keys").alias("key")))
    hubs = (keyed.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
            .where("hub < last").select("key", "hub"))
    # a document links to its smallest hub, and that hub to the document's others
    met = (keyed.join(hubs, "key").groupBy("id").agg(F.min("hub").alias("b"), F.collect_set("hub").alias("hubs"))
           .select("b", F.explode(F.array_union("hubs", F.array("id"))).alias("a")).where("a <> b").distinct())
    return connected_components(met)


def near_duplicate_components(df: DataFrame, text: str = "text", key: str = "doc_id",
                              block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links documents of similarity 0.85 or more and names their components.

    Returns ``key``, ``n_shingles``, ``component_id`` (the smallest id reachable)
    and ``kept`` (whether the row is the one of that id).  Rows without words
    are linked with nothing.  A row whose id is null takes its copies'
    component, or null and is kept.  Rows that repeat an id count as one
    document.  An empty table gives an empty result.
    """
    signed = written(_signed(df, text, key), "signatures")
    families = _families(signed)
    sizes = signed.where("id IS NOT NULL").groupBy("id").agg(F.max("n_shingles").alias("n"))
    blocks = (families.join(sizes, "id").groupBy("component")
              .agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks")))
    dealt = written(families.join(blocks, "component")
                    .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")), "families")

    @F.pandas_udf("array<long>")
    def sets(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t).view(np.int64) for t in texts], dtype=object)

    # each block meets itself and every other block of its family once
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    grouped = (df.select(F.col(key).alias("id"), F.col(text).alias("text")).join(dealt, "id")
               .select("id", "component", "block", "blocks", sets("text").alias("shingles"))
               .withColumn("other", other)
               .select("id", "component", "block", "shingles", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high")))

    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group[group["shingles"].map(len) > 0].drop_duplicates("id").sort_values("id")
        low = group[group["block"] == group["low"]]
        high = group[group["block"] != group["low"]]
        alone = bool((group["low"] == group["high"]).all())
        if len(low) + len(high) < 2 or (not alone and (low.empty or high.empty)):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        ids = np.concatenate([low["id"].to_numpy(), high["id"].to_numpy()])
        found = linked_pairs(low["shingles"].tolist(), None if alone else high["shingles"].tolist())
        return pd.DataFrame({"a": [ids[i] for i, _ in found], "b": [ids[j] for _, j in found]}, dtype="int64")

    linked = connected_components(grouped.groupBy("component", "low", "high").applyInPandas(links, "a long, b long"))
    members = (signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id"))
               .join(linked, "id", "left")
               .select("digest", F.coalesce("component", "id").alias("component")))
    return (signed.join(members, "digest", "left")
            .select(F.col("id").alias(key), "n_shingles",
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))
