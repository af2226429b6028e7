"""Packing of tokenised documents into sequences of a fixed capacity.

Documents longer than the capacity are cut into pieces; pieces are then placed
into as few sequences as possible.  A best-fit start is improved by local
search: the emptiest sequence gives its pieces away, by moves, exchanges of one
piece for a shorter one, or of two pieces for one, as long as the sum of squared
fills grows; a sequence left empty disappears.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations, groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagegauge.llm.bpe import library_encoder
from usagegauge.llm.tables import written

CAPACITY = 2048
SEPARATOR_ID = 0

#: Pieces packed together in one task.  Each group leaves at most about one
#: part-filled sequence more than packing everything at once would.
GROUP_PIECES = 60_000

#: Text that a worker encodes together.  More text shares more words, but takes more memory.
BYTES_AT_ONCE = 1 << 25

PIECES = "piece int, start long, length long, ids_crc32 long"
_PIECES_TYPE = pa.list_(pa.struct({"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
                                   "ids_crc32": pa.int64()}))


def _by_size(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Slices of an array that hold about ``size`` bytes each, or a single longer text."""
    before = np.cumsum([0, *pc.fill_null(pc.binary_length(texts), 0).to_pylist()])[:-1]
    starts = [0, *(np.flatnonzero(np.diff(before // size)) + 1).tolist(), len(texts)]
    for first, end in pairwise(starts):
        yield texts.slice(first, end - first)


def cut_pieces(df: DataFrame, capacity: int = CAPACITY, text: str = "text", key: str = "doc_id",
               tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece: the key, piece number, start, length and CRC-32 of its ids.

    A document's ids are those of its whole text (null: empty) and a closing
    separator, so even an empty document has one piece of length 1.
    """
    @F.arrow_udf(f"array<struct<{PIECES.replace(' ', ':').replace(',:', ',')}>>")
    def pieces_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = library_encoder(tokenizer_dir)
        for batch in batches:
            for texts in _by_size(batch, BYTES_AT_ONCE):
                found, bounds = own.encode_all(texts)
                rows = []
                for first, end in pairwise(bounds.tolist()):
                    ids = np.append(found[first:end], SEPARATOR_ID).astype("<u4")
                    cuts = range(0, len(ids), capacity)
                    rows.append([{"piece": n, "start": at, "length": len(part := ids[at: at + capacity]),
                                  "ids_crc32": zlib.crc32(part.tobytes())} for n, at in enumerate(cuts)])
                yield pa.array(rows, _PIECES_TYPE)
        own.clear()  # the worker goes on to other steps, which need the memory

    return df.select(F.col(key), F.explode(pieces_of(F.col(text))).alias("p")).select(key, "p.*")


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Places the longest pieces first, each where it leaves the least room."""
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence with r tokens of room exists
    bins: list[list[int]] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        fits = rooms >> need
        if fits:
            room = need + (fits & -fits).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        if room > need:
            with_room[room - need].append(at)
            rooms |= 1 << (room - need)
    return bins


def search_swaps(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empties part-filled sequences by moves and exchanges that raise the squared fill.

    Every part-filled sequence gives away what it can, the emptiest first.  Passes
    go on until none of them changes anything, or until all room left together is
    less than one sequence, so that no packing could do with fewer.
    """
    lengths = lengths.astype(np.int64)
    fill = np.array([lengths[b].sum() for b in bins], dtype=np.int64)
    place = np.empty(len(lengths), dtype=np.int64)
    for b, items in enumerate(bins):
        place[items] = b
    spare = capacity * len(bins) - int(fill.sum())
    changed = True
    while changed and spare >= capacity:
        changed = False
        part = np.flatnonzero((fill > 0) & (fill < capacity))
        items = np.flatnonzero(fill[place] < capacity)
        for source in _sources(bins, part, lengths, fill, capacity):
            while fill[source] and (found := _best_exchange(bins[source], source, part, items, lengths, fill, place,
                                                            capacity)):
                offer, target, back = found
                for given, taker, giver in ((offer, target, source), (back, source, target)):
                    for i in given:
                        bins[giver].remove(i)
                        bins[taker].append(i)
                        place[i] = taker
                gain = int(lengths[offer].sum() - lengths[back].sum())
                fill[target] += gain
                fill[source] -= gain
                changed = True
            if not fill[source]:
                spare -= capacity
                if spare < capacity:
                    break
    return [b for b in bins if b]


def _offers(own: list[int], lengths: np.ndarray) -> list[list[int]]:
    """One or two pieces of a sequence, for every size that they can have."""
    by_length: dict[int, list[int]] = {}
    for i in own:
        by_length.setdefault(int(lengths[i]), []).append(i)
    # equal lengths are interchangeable, and few different ones fit into a sequence
    return ([same[:1] for same in by_length.values()] + [same[:2] for same in by_length.values() if len(same) > 1]
            + [[a[0], b[0]] for a, b in combinations(by_length.values(), 2)])


def _sources(bins: list[list[int]], part: np.ndarray, lengths: np.ndarray, fill: np.ndarray,
             capacity: int) -> list[int]:
    """The sequences that may have something to give to one at least as full, the emptiest first.

    Goes from the fullest down and keeps, for each size of offer, the shortest
    piece that any sequence met so far would return for it.
    """
    least = np.full(capacity + 1, capacity + 1)
    found = []
    for _, same in groupby(part[np.argsort(-fill[part], kind="stable")].tolist(), key=fill.__getitem__):
        same = list(same)

        def meet() -> None:
            for b in same:
                room = capacity - int(fill[b])
                least[: room + 1] = 0
                for length in {int(lengths[i]) for i in bins[b]}:
                    np.minimum(least[: length + room + 1], length, out=least[: length + room + 1])

        if len(same) > 1:  # they can also give to each other
            meet()
        for b in same:
            sizes = np.array([sum(int(lengths[i]) for i in o) for o in _offers(bins[b], lengths)])
            if (sizes > least[sizes]).any():
                found.append(b)
        if len(same) == 1:
            meet()
    return found[::-1]


def _best_exchange(own: list[int], source: int, part: np.ndarray, items: np.ndarray, lengths: np.ndarray,
                   fill: np.ndarray, place: np.ndarray, capacity: int) -> tuple[list[int], int, list[int]] | None:
    """One or two pieces of a sequence, who takes them, and the piece given back, if any.

    Takers are at least as full, so the squared fill grows.  The exchange that
    moves most tokens wins; of equal ones the tightest.
    """
    others = part[(part != source) & (fill[part] >= fill[source])]
    at = items[(place[items] != source) & (fill[place[items]] >= fill[source])]
    # a taker has room for so much once it has given back nothing or the piece
    room = np.concatenate([capacity - fill[others], lengths[at] + capacity - fill[place[at]]])
    returned = np.concatenate([np.zeros(len(others), dtype=np.int64), lengths[at]])
    least = np.full(capacity + 1, capacity + 1)
    np.minimum.at(least, room, returned)
    least = np.minimum.accumulate(least[::-1])[::-1]  # shortest return for each size of offer

    offers = _offers(own, lengths)
    sizes = np.array([lengths[o].sum() for o in offers])
    gains = sizes - least[sizes]
    best = int(gains.argmax())
    if gains[best] <= 0:
        return None
    size = sizes[best]
    takers = np.flatnonzero((room >= size) & (returned == least[size]))
    taker = int(takers[room[takers].argmin()])
    if taker < len(others):
        return offers[best], int(others[taker]), []
    back = int(at[taker - len(others)])
    return offers[best], int(place[back]), [back]


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES,
         key: str = "doc_id") -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Pieces are dealt by hash into groups of about ``group_pieces``, packed one
    group per task.  Repeated rows are packed as often as they occur; an empty
    table gives an empty result.
    """
    pieces = written(pieces, "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))
    grouped = pieces.withColumn("sequence_id", F.pmod(F.xxhash64(key, "piece"), F.lit(groups)))
    schema = f"{', '.join(f'`{n}` {t}' for n, t in grouped.dtypes)}, offset long"

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values([key, "piece"], kind="stable", ignore_index=True)
        lengths = group["length"].to_numpy()
        bins = search_swaps(best_fit(lengths, capacity), lengths, capacity)
        order = np.concatenate([np.asarray(b, dtype=np.int64) for b in bins])
        sizes = np.array([len(b) for b in bins])
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        group = group.iloc[order]
        return group.assign(sequence_id=group["sequence_id"] * (1 << 32) + np.repeat(np.arange(len(bins)), sizes),
                            offset=before - before[first])

    return grouped.groupBy("sequence_id").applyInPandas(packed, schema)


def pack_documents(df: DataFrame, capacity: int = CAPACITY, text: str = "text", key: str = "doc_id",
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Packs whole documents: cuts the long ones and places every piece."""
    return pack(cut_pieces(df, capacity, text, key, tokenizer_dir), capacity, key=key)
