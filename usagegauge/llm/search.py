"""Ranked search: the documents that score highest for each query, by impact lists.

Each task keeps, for a block of its documents at a time, one list per term with
the documents ordered by the term's impact.  A query reads its terms' lists from
the top and looks up every document met in all other lists too.  The position up
to which a list has been seen without a gap, by reading or by look-ups, is its
best position; no document still unseen can score above the sum of the impacts
there.  The search of a block ends when that sum is below the lowest score kept.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagegauge.llm.tables import written

#: Queries are answered in blocks of about this many terms, repeats included.
BLOCK_TERMS = 20_000

#: Cells of a block's table of impacts (documents by terms).
BLOCK_CELLS = 6_000_000

#: Positions read from each list at first; the number doubles each time.
FIRST_READ = 16

_NO_ID = np.iinfo(np.int64).max

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters, digits and characters beyond ASCII."""
    return (text or b"").translate(_FOLD).split()


def _query_blocks(queries: DataFrame, key: str, text: str) -> Iterator[dict]:
    """Distinct terms by query id, in blocks; rows that repeat an id are one query."""
    block, size = {}, 0
    rows = queries.select(F.col(key).cast("long"), F.col(text).cast("binary")).orderBy(key)
    for query, content in rows.toLocalIterator():
        if query not in block and size >= BLOCK_TERMS:
            yield block
            block, size = {}, 0
        own = block.setdefault(query, set())
        before = len(own)
        own.update(terms_of(bytes(content or b"")))
        size += len(own) - before
    if block:
        yield block


def _lists(values: list[int], ends: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(values, pa.int32()))


def index_documents(df: DataFrame, number: dict[bytes, int], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Length of every document in terms, and how often it holds each of the numbered terms."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, terms, uses = [], [], [], []
            for content in batch.column(1):
                words = terms_of(content.as_py())
                for word, n in Counter(words).items():
                    if (found := number.get(word)) is not None:
                        terms.append(found)
                        uses.append(n)
                lengths.append(len(words))
                ends.append(len(terms))
            yield pa.record_batch({"id": batch.column(0), "length": pa.array(lengths, pa.int64()),
                                   "terms": _lists(terms, ends), "uses": _lists(uses, ends)})

    return (df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary"))
            .mapInArrow(index, "id long, length long, terms array<int>, uses array<int>"))


def _documents_with(indexed: DataFrame, number_of_terms: int) -> np.ndarray:
    """How many documents hold each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(number_of_terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=number_of_terms)
        yield pa.record_batch({"term": np.flatnonzero(total), "n": total[total > 0]})

    found = indexed.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    total = np.zeros(number_of_terms, dtype=np.int64)
    for term, n in found.collect():
        total[term] = n
    return total


class ImpactLists:
    """The impact lists of a block of documents.

    ``doc``, ``term`` and ``impact`` describe the occurrences, one for each
    document and term.  A score is the weighted sum of impacts.
    """

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int):
        self.ids = ids
        order = np.lexsort((-impact, term))
        self.docs, self.impacts = doc[order], impact[order]
        self.sizes = np.bincount(term, minlength=terms)
        self.starts = np.cumsum(self.sizes) - self.sizes
        #: impact, and place in the term's list, of every document and term
        self.impact = np.zeros((len(ids), terms), dtype=np.int32)
        self.impact[doc, term] = impact
        self.place = np.full((len(ids), terms), len(ids) + 1, dtype=np.int32)
        self.place[self.docs, term[order]] = np.arange(len(order)) - self.starts[term[order]]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int,
               scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of this block and those found before, best first."""
        held = (self.sizes[terms] > 0) & (weights > 0)
        terms, weights = terms[held], weights[held]
        if not len(terms):
            return scores, ids
        starts, sizes = self.starts[terms], self.sizes[terms]
        row = np.arange(len(terms))
        met = np.zeros(len(self.ids), dtype=bool)
        seen = np.zeros((len(terms), len(self.ids) + 2), dtype=bool)  # the last column stands for "not in the list"
        best, read, width = np.zeros(len(terms), dtype=np.int64), 0, FIRST_READ
        while True:
            # impacts at the best positions; a list seen to its end has nothing left
            limit = np.where(best < sizes, self.impacts[starts + np.maximum(best - 1, 0)], 0) @ weights
            if limit == 0 or (len(scores) == k and limit < scores[-1]):
                return scores, ids
            at = read + np.arange(width)
            new = np.unique(self.docs[(starts[:, None] + at)[at < sizes[:, None]]])
            new = new[~met[new]]
            read, width = read + width, 2 * width
            met[new] = True
            cells = np.ix_(new, terms)
            total = self.impact[cells] @ weights
            seen[row, self.place[cells]] = True
            seen[:, -1] = False
            best = seen.argmin(axis=1)
            scores = np.concatenate([scores, total[total > 0]])
            ids = np.concatenate([ids, self.ids[new[total > 0]]])
            top = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[top], ids[top]


def _ranked_block(df: DataFrame, block: dict, k: int, text: str, key: str) -> DataFrame:
    number = {t: i for i, t in enumerate(sorted(set().union(*block.values())))}
    indexed = written(index_documents(df, number, text, key), "term-index")
    documents, length = indexed.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    held_by = _documents_with(indexed, len(number))
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held_by.tolist()],
                      dtype=np.int64)
    queries = [(query, np.array(sorted(number[t] for t in own), dtype=np.int64)) for query, own in block.items()]
    size = max(1, min(4096, BLOCK_CELLS // max(1, len(number))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in queries]
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                ids, lengths, terms, uses = batch.slice(at, size).columns
                doc = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
                uses = uses.flatten().to_numpy().astype(np.int64)
                share = np.array([50 + 50 * n * documents // length for n in lengths.to_pylist()], dtype=np.int64)
                lists = ImpactLists(ids.fill_null(_NO_ID).to_numpy(), doc, terms.flatten().to_numpy(),
                                    1_000_000_000 * uses // (1000 * uses + 20 * share[doc]), len(number))
                found = [lists.search(own, weight[own], k, *best) for (_, own), best in zip(queries, found)]
        for (query, _), (scores, ids) in zip(queries, found):
            yield pa.record_batch({"query": pa.array([query] * len(ids), pa.int64()),
                                   "id": pa.array(ids, mask=ids == _NO_ID), "score": scores})

    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (indexed.mapInArrow(search, "query long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def search_documents(df: DataFrame, queries: DataFrame, k: int = 50, text: str = "text", key: str = "doc_id",
                     query_text: str = "text", query_key: str = "item_id") -> DataFrame:
    """The ``k`` documents that score highest for each query, with scores above 0.

    Returns ``query_key``, ``rank`` from 1, ``key`` and ``score``; equal scores go
    by ascending id, documents without an id last.  A term counts more the fewer
    documents hold it and the more often the document does, relative to its
    length.  Queries without terms, and null or empty documents, find nothing.
    Rows that repeat a query id are one query with all their terms.
    """
    found = None
    for block in _query_blocks(queries, query_key, query_text):
        ranked = _ranked_block(df, block, k, text, key)
        found = ranked if found is None else found.union(ranked)
    if found is None:
        found = df.sparkSession.createDataFrame([], "query long, id long, score long, rank int")
    return found.select(F.col("query").alias(query_key), "rank", F.col("id").alias(key), "score")
