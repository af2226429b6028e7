"""Removal of passages that occur more than once, by run-length indexes.

A passage is a string of ``length`` bytes.  Its anchor is the place inside it
whose short string has the smallest hash, so equal passages have equal anchors
at the same offset.  Neighbouring passages with one anchor form a territory; all
copies of a passage lie in territories of one anchor, which Spark brings together.

A territory that occurs twice as a whole repeats with all its passages.  Where an
anchor has differing territories, a run-length index finds the passages they
share: the Burrows-Wheeler transform of their texts is compressed into runs, only
the ends of runs keep a sample with the length of the match to the neighbouring
suffix, and one pass over the text carries these lengths on to every position.
The few anchors with too many differing territories for one index are settled by
counting the hashes of their single passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagegauge.llm.tables import written

#: A repeated passage has this many bytes at least.
LENGTH = 400

#: Bytes of text in a run-length index, on average.
INDEX_BYTES = 2_000_000

#: Anchors with more differing territories are settled passage by passage.
MAX_VARIANTS = 2_000

#: Start positions looked at together; longer texts are processed in slices.
_SLICE = 1 << 19

_SEPARATOR = 0xFF  # never part of UTF-8
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(12).integers(1, 2**63, size=256, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Hashes:
    """Hashes of all substrings of ``data``, from one sum over its bytes."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(10, int(len(data)).bit_length())
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data] * _powers(_BASE, size)[: len(data)], out=self.sums[1:])
        self.back = _powers(pow(_BASE, -1, 1 << 64), size)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def _smallest(keys: np.ndarray, width: int, count: int) -> np.ndarray:
    """Minimum of the ``width`` keys from each of the first ``count`` positions on."""
    full = np.concatenate([keys, np.full(-len(keys) % width, np.iinfo(np.uint64).max, dtype=np.uint64)])
    blocks = full.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1: width - 1 + count])


def territories(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """Document, first start, number of passages, anchor hash and content hash of every territory.

    ``data`` holds the bytes of consecutive documents that begin at ``offsets``
    (with the end of the last one).  Every passage belongs to one territory.
    """
    short = max(1, length // 4)
    for base in range(0, len(data) - length + 1, _SLICE):
        part = data[base: base + _SLICE + length - 1]
        count, hashes = len(part) - length + 1, Hashes(part)
        at = np.arange(len(part) - short + 1)
        anchors = hashes.of(at, at + short)
        # the position breaks ties: the leftmost of equal strings is the anchor
        keys = (anchors & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        anchor = (_smallest(keys, length - short + 1, count) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = base + np.arange(count)
        document = np.searchsorted(offsets, starts, side="right") - 1
        inside = starts + length <= offsets[document + 1]
        differs = (np.diff(anchor) != 0) | (np.diff(document) != 0) | (np.diff(inside) != 0)
        first = np.concatenate([[0], np.flatnonzero(differs) + 1])
        last = np.append(first[1:], count) - 1
        first, last = first[inside[first]], last[inside[first]]
        yield (document[first], base + first - offsets[document[first]], last - first + 1,
               anchors[anchor[first]].view(np.int64), hashes.of(first, last + length).view(np.int64))


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (bytes), sorted, by doubling the length compared."""
    n, step = len(text), 8
    padded = np.concatenate([text, np.full(8, _SEPARATOR, dtype=np.uint8)])
    key = np.ndarray(n, dtype=">u8", buffer=padded, strides=(1,)).astype(np.uint64)
    order = key.argsort(kind="stable")
    key = key[order]
    slots, rank = np.arange(n), np.empty(n, dtype=np.int64)
    while True:
        new = np.concatenate([[True], key[1:] != key[:-1]])
        group = np.maximum.accumulate(np.where(new, slots, 0))
        rank[order[slots]] = group
        open_ = ~(new & np.append(new[1:], True))
        slots = slots[open_]
        if not len(slots):
            return order
        following = order[slots] + step
        key = np.where(following < n, rank[np.minimum(following, n - 1)], following) + group[open_] * (2 * n + step)
        sorted_ = key.argsort(kind="stable")
        order[slots], key, step = order[slots][sorted_], key[sorted_], 2 * step


def _common(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of the suffixes at ``a`` and ``b``, word by word."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(16, dtype=np.uint8)])
    words = np.ndarray(n + 8, dtype="<u8", buffer=padded, strides=(1,))
    length, left = np.zeros(len(a), dtype=np.int64), np.arange(len(a))
    while len(left):
        x, y = a[left] + length[left], b[left] + length[left]
        differ = words[np.minimum(x, n)] ^ words[np.minimum(y, n)]
        same = (differ == 0) & (x < n) & (y < n)
        lowest = differ[~same] & (~differ[~same] + np.uint64(1))
        length[left[~same]] += np.where(lowest > 0, np.log2(np.maximum(lowest, 1).astype(np.float64)), 0).astype(np.int64) // 8
        left = left[same]
        length[left] += 8
    return length


class RunLengthIndex:
    """The runs of a text's Burrows-Wheeler transform, with a sample at both ends of each run.

    A sample is a text position and the length of its match with the suffix next
    to it in sorted order, across the border of the run.  Inside a run the match
    of a position is that of the position before it less one, so the samples
    tell the longest match of every position.
    """

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        before = np.where(order > 0, text[order - 1].astype(np.int64), -1)
        border = np.flatnonzero(before[1:] != before[:-1])
        ends, starts = order[border], order[border + 1]
        length = _common(text, ends, starts)
        self.size = len(text)
        self.samples = [(np.append(ends, order[-1]), np.append(length, 0)), (np.append(order[0], starts), np.append(0, length))]

    def longest_matches(self) -> np.ndarray:
        """For each text position, the length of its longest match elsewhere in the text."""
        best, at = np.zeros(self.size, dtype=np.int64), np.arange(self.size)
        for positions, lengths in self.samples:
            sample = np.full(self.size, -1, dtype=np.int64)
            sample[positions] = lengths
            last = np.maximum.accumulate(np.where(sample >= 0, at, 0))
            best = np.maximum(best, sample[last] - (at - last))
        return best


def _stretches(found: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, first and last place of each stretch of neighbouring places where ``found`` holds."""
    owner, at = owner[found], at[found]
    new = np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(at) != 1)])[: len(at)]
    first = np.flatnonzero(new)
    return owner[first], at[first], at[np.append(first[1:], len(at)) - 1] if len(at) else at


_FOUND = "anchor long, content long, first int, last int"


def _shared_in_indexes(rows: DataFrame, length: int, parts: int) -> DataFrame:
    """Passages of each territory that another one of its anchor holds too."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        texts = [np.frombuffer(t.as_py(), dtype=np.uint8) for t in table["text"]]
        separator = np.array([_SEPARATOR], dtype=np.uint8)
        text = np.concatenate([x for t in texts for x in (t, separator)])
        sizes = np.array([len(t) + 1 for t in texts])
        owner = np.repeat(np.arange(len(texts)), sizes)
        at = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[owner]
        passage = at <= sizes[owner] - 1 - length
        own, first, last = _stretches(passage & (RunLengthIndex(text).longest_matches() >= length), owner, at)
        yield pa.record_batch({"anchor": table["anchor"].combine_chunks().take(own), "content": table["content"].combine_chunks().take(own),
                               "first": first.astype(np.int32), "last": last.astype(np.int32)})

    schema = pa.schema([("anchor", pa.int64()), ("content", pa.int64()), ("text", pa.binary())])
    return rows.select("anchor", "content", "text").repartition(parts, "anchor").mapInArrow(find, _FOUND)


def _shared_by_counting(rows: DataFrame, length: int) -> DataFrame:
    """The same, from how often each single passage's hash occurs."""
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, text in zip(*batch.columns):
                data = np.frombuffer(text.as_py(), dtype=np.uint8)
                at = np.arange(len(data) - length + 1)
                yield pa.record_batch({"passage": Hashes(data).of(at, at + length).view(np.int64), "at": at.astype(np.int32),
                                       "anchor": np.full(len(at), anchor.as_py()), "content": np.full(len(at), content.as_py())})

    single = written(rows.select("anchor", "content", "text").mapInArrow(
        passages, "passage long, at int, anchor long, content long"), "passages")
    repeated = single.groupBy("passage").count().where("count > 1").select("passage")
    return single.join(repeated, "passage").select("anchor", "content", F.col("at").alias("first"), F.col("at").alias("last"))


def remove_repeated_passages(df: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """Removes every byte that lies in a passage which also starts anywhere else.

    Passages are judged on the input, in the same document too, and may overlap.
    Returns ``key``, ``n_bytes``, the removed ``spans`` (start and end in bytes)
    and the ``kept`` bytes, which may end inside a character.  Null texts count
    as empty.  Rows may share an id; equal rows repeat each other.
    """
    texts = df.select(F.col(key).alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("digest"),
                      F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    id_type = df.schema[key].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            content = batch.column(2)
            offsets = np.frombuffer(content.buffers()[1], dtype=np.int32)[content.offset: content.offset + len(content) + 1]
            data = np.frombuffer(content.buffers()[2] or b"", dtype=np.uint8)[offsets[0]: offsets[-1]]
            for document, start, count, anchor, own in territories(data, offsets.astype(np.int64) - offsets[0], length):
                yield pa.record_batch({"id": batch.column(0).take(pa.array(document)), "digest": batch.column(1).take(pa.array(document)),
                                       "start": start.astype(np.int32), "count": count.astype(np.int32), "anchor": anchor, "content": own})

    found = written(texts.mapInArrow(find, f"id {id_type}, digest long, start int, count int, anchor long, content long"), "territories")
    distinct = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("id", "digest", "start", "count")).alias("place"))
    variants = distinct.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    shared = written(distinct.join(variants, "anchor", "left").where("copies > 1 OR variants > 1"), "shared-territories")

    # the texts of one copy of each territory whose anchor has others
    places = (shared.where("variants > 1").select("place.*", "anchor", "content", "variants")
              .groupBy("id", "digest").agg(F.collect_list(F.struct("start", "count", "anchor", "content", "variants")).alias("wanted")))
    cut = F.transform("wanted", lambda w: F.struct(w["anchor"].alias("anchor"), w["content"].alias("content"), w["variants"].alias("variants"),
                                                   F.substring("text", w["start"] + 1, w["count"] + length - 1).alias("text")))
    same = lambda other: (texts["digest"] == other["digest"]) & texts["id"].eqNullSafe(other["id"])
    differing = written(texts.join(places, same(places)).select(F.explode(cut).alias("t")).select("t.*")
                        .dropDuplicates(["anchor", "content"]), "differing-territories")
    few = F.col("variants") <= MAX_VARIANTS
    size, many = differing.agg(F.sum(F.when(few, F.length("text"))), F.count_if(~few)).first()
    repeats = shared.where("copies > 1").select("anchor", "content", F.lit(0).alias("first"), (F.col("place.count") - 1).alias("last"))
    if size:
        repeats = repeats.union(_shared_in_indexes(differing.where(few), length, -(-size // INDEX_BYTES)))
    if many:
        repeats = repeats.union(_shared_by_counting(differing.where(~few), length))

    spans = (found.join(repeats, ["anchor", "content"])
             .select("id", "digest", F.struct((F.col("start") + F.col("first")).alias("start"),
                                              (F.col("start") + F.col("last") + length).alias("end")).alias("span"))
             .groupBy("id", "digest").agg(F.sort_array(F.collect_set("span")).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, merged = [], []
            for content, spans in zip(batch.column(1), batch.column(2)):
                data, parts, removed, at = content.as_py(), [], [], 0
                for span in spans.as_py() or ():
                    if removed and span["start"] <= removed[-1]["end"]:
                        removed[-1]["end"] = max(removed[-1]["end"], span["end"])
                    else:
                        removed.append(span)
                for span in removed:
                    parts.append(data[at: span["start"]])
                    at = span["end"]
                kept.append(b"".join([*parts, data[at:]]))
                merged.append(removed)
            yield pa.record_batch({key: batch.column(0), "n_bytes": pa.array([len(t.as_py()) for t in batch.column(1)], pa.int64()),
                                   "spans": pa.array(merged, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                                   "kept": pa.array(kept, pa.binary())})

    return (texts.join(spans, same(spans), "left").select(texts["id"], "text", "spans")
            .mapInArrow(remove, f"`{key}` {id_type}, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"))
