"""Byte-pair encoding and decoding of whole texts by dynamic programming.

A byte-pair encoding of a string has one token per prefix that can end it: the
last token of the encoding of that prefix.  ``PieceEncoder`` walks a piece once
with an automaton that reports every vocabulary token ending at each position,
keeps the one that is compatible with the last token of what stands before it,
and follows these back-pointers from the end.  The ids equal those of the
``tokenizers`` library without replaying merges.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from usagegauge.llm.tables import with_computed

VOCABULARY = "word_bpe_49k.json"

#: Entries a worker keeps of pieces it has met; the table starts anew beyond it.
CACHE_SIZE = 600_000

#: The same for the pieces that runs of characters are made of.
PIECE_CACHE_SIZE = 250_000

#: Longer runs of characters (such as sentences without spaces) hardly repeat.
LONGEST_KNOWN = 32

#: Rows whose results a worker sends back together.
ROWS_AT_ONCE = 500

#: Words that the library gets in one call.
WORDS_AT_ONCE = 1000

_END = "￿"
_NEVER = 1 << 60
_START = -1


class PieceEncoder:
    """Encodes single pieces (words after pre-tokenisation) of one vocabulary."""

    def __init__(self, vocab: dict[str, int], merges: list, end_suffix: str):
        def plain(token: str) -> str:
            return token[: -len(end_suffix)] + _END if end_suffix and token.endswith(end_suffix) else token

        self.end = _END if end_suffix else ""
        #: token id -> (rank of the merge that made it, left part, right part)
        self.made: dict[int, tuple[int, int, int]] = {}
        #: pair of token ids -> rank of their merge
        self.rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(merges):
            left, right = merge if isinstance(merge, (list, tuple)) else merge.split(" ")
            a, b = vocab[left], vocab[right]
            self.rank[a, b] = rank
            self.made.setdefault(vocab[left + right], (rank, a, b))
        self.automaton = ahocorasick.Automaton()
        self.length: dict[int, int] = {}
        for token, i in vocab.items():
            text = plain(token)
            if text and text != _END:
                self.automaton.add_word(text, i)
                self.length[i] = len(text)
        self.automaton.make_automaton()
        self.compatible = lru_cache(maxsize=PIECE_CACHE_SIZE // 2)(self._compatible)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge of ``token`` while it is built.

        ``side`` 1 is the left edge, 2 the right; from the last to the first,
        each with the rank of the merge that replaces it.
        """
        edge, until = [(token, _NEVER)], 0
        while token in self.made:
            until, token = self.made[token][0], self.made[token][side]
            edge.append((token, until))
        return edge

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens across their border.

        Replays only the border: which token stands on either side of it while
        merges are applied by rank, leftmost first.
        """
        a, b = self._edge(left, 2), self._edge(right, 1)
        while True:
            (x, x_until), (y, y_until) = a[-1], b[-1]
            rank = self.rank.get((x, y), _NEVER)
            if rank < x_until and rank <= y_until and rank != _NEVER:
                return False
            if len(a) == 1 and len(b) == 1:
                return True
            (a if x_until <= y_until else b).pop()

    def encode(self, piece: str) -> list[int]:
        """Token ids of one piece."""
        text, compatible = piece + self.end, self.compatible
        last: list[int | None] = [None] * (len(text) + 1)
        last[0] = _START
        for at, token in self.automaton.iter(text):
            if last[at + 1] is None:
                before = last[at + 1 - self.length[token]]
                if before is not None and (before == _START or compatible(before, token)):
                    last[at + 1] = token
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at -= self.length[last[at]]
        return ids[::-1]


#: Letters up to here need no composition, and Unicode versions agree on them.
_LATIN = [chr(i) for i in range(0x180)]
_BEYOND_LATIN = re.compile(f"[^{re.escape(_LATIN[0])}-{_LATIN[-1]}]")


def _latin_pattern(pattern: str) -> re.Pattern:
    """A pre-tokenizer's pattern with its Unicode classes spelled out for Latin letters."""
    def of(kind: str) -> str:
        return "".join(c for c in _LATIN if unicodedata.category(c)[0] == kind)
    spaces = "\t-\r \x85\xa0"
    return re.compile(pattern.replace(r"\p{L}", of("L")).replace(r"\p{N}", of("N")).replace(r"\s", spaces))


class KnownRuns(dict):
    """Encodes whole texts by runs of characters between white space, which no token crosses.

    The mapping remembers the ids of each run it has met, packed as bytes;
    ``encode_run`` finds those of a new one.
    """

    #: white space of Unicode
    _RUNS = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
    #: separators that ``str.split`` takes for white space, but Unicode does not
    _SEPARATORS = "\x1c\x1d\x1e\x1f"

    def __init__(self, encode_run: Callable[[str], list[int]]):
        super().__init__()
        self.encode_run = encode_run

    def __missing__(self, run: str) -> bytes:
        packed = np.array(self.encode_run(run), dtype=np.int32).tobytes()
        if len(run) <= LONGEST_KNOWN:
            if len(self) >= CACHE_SIZE:
                self.clear()
            self[run] = packed
        return packed

    def runs(self, text: str | None) -> list[str]:
        text = text or ""
        return self._RUNS.findall(text) if any(s in text for s in self._SEPARATORS) else text.split()

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; null counts as empty."""
        return np.frombuffer(b"".join(map(self.__getitem__, self.runs(text))), dtype=np.int32)


class TextEncoder:
    """Encodes and decodes whole texts with a ``tokenizers`` file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        self.library = Tokenizer.from_file(path)
        self.pieces = PieceEncoder(model["model"]["vocab"], model["model"]["merges"],
                                   model["model"].get("end_of_word_suffix") or "")
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t for t, i in self.library.get_vocab(with_added_tokens=True).items()}
        self.latin_pieces = _latin_pattern(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.bytes_of = ByteLevel(add_prefix_space=False, use_regex=False)
        self.known: dict[str, array] = {}
        self.encode = KnownRuns(self._run).encode

    def _piece(self, piece: str) -> array:
        """Ids of a lower-case Latin piece, which is remembered: it may stand in many runs."""
        ids = self.known.get(piece)
        if ids is None:
            if len(self.known) >= PIECE_CACHE_SIZE:
                self.known.clear()
            as_bytes = piece if piece.isascii() and piece.isprintable() else self.bytes_of.pre_tokenize_str(piece)[0][0]
            ids = self.known[piece] = array("i", self.pieces.encode(as_bytes))
        return ids

    def _run(self, run: str) -> list[int]:
        ids: list[int] = []
        for part in self._special.split(run) if self._special else (run,):
            if part in self.special:
                ids.append(self.special[part])
            elif not _BEYOND_LATIN.search(part):
                for piece in self.latin_pieces(part.lower()):
                    ids += self._piece(piece)
            else:
                normal = self.library.normalizer.normalize_str(part)
                for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(normal):
                    ids += self.pieces.encode(piece)
        return ids

    def decode(self, ids) -> str:
        """The text of token ids; the vocabulary has no decoder, so tokens are joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids))


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """The vocabulary file; its folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """This process's encoder."""
    return _encoder(vocabulary_path(tokenizer_dir))


class LibraryRuns(KnownRuns):
    """Takes the ids from the ``tokenizers`` library, for callers that need nothing else.

    The library takes longer to be called than to encode a word, so the new runs
    of a text go to it together.  Most are a word with or without punctuation after
    it: they have the ids of these parts, which need no further preparation and
    each end with a token that ends a word.  Between other runs stands a control
    character.

    Spark already keeps every core busy, so the library gets no threads of its own
    unless ``TOKENIZERS_PARALLELISM`` asks for them.
    """

    _BETWEEN = "\x01"
    #: a lower-case Latin word and the ASCII punctuation after it, which no token joins
    _WORD = _latin_pattern(r"([\p{L}]+)([!-/:-@\[-`{-~]*)")
    #: the same in any case, except for letters whose lower case is two characters
    _CASED_WORD = _latin_pattern(r"^(?P<word>[\p{L}]*)(?P<after>[!-/:-@\[-`{-~]*)$").pattern.replace("\u0130", "")

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        super().__init__(lambda run: self.library.encode(run, add_special_tokens=False).ids)
        self.between_id, = self.encode_run(self._BETWEEN)
        self.parts = Tokenizer(self.library.model)
        self.parts.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.ascii_parts = Tokenizer(self.library.model)  # printable ASCII stands for its own bytes
        self.ascii_parts.pre_tokenizer = WhitespaceSplit()
        vocab, suffix = self.library.get_vocab(with_added_tokens=True), self.library.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocab.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocab.items() if token.endswith(suffix)]] = True

    def _learn(self, new: list[str]) -> None:
        """Remembers the ids of new runs."""
        if len(self) + 3 * len(new) > CACHE_SIZE:
            self.clear()
        words = [(run, *found.groups()) for run in new if (found := self._WORD.fullmatch(run.lower()))]
        parts = {word for _, word, _ in words} | {after for _, _, after in words}
        parts = [p for p in parts if p and p not in self]
        if parts:
            ids, ends = self._encode_parts(parts)
            self._remember(parts, ids, [0, *ends[:-1].tolist()], ends.tolist())
        for run, word, after in words:
            self[run] = self[word] + self[after] if after else self[word]
        others = [run for run in new if run not in self]
        if others:
            ids = self._ids(self.library, f" {self._BETWEEN} ".join(others))
            ends = [*np.flatnonzero(ids == self.between_id).tolist(), len(ids)]
            self._remember(others, ids, [0, *(e + 1 for e in ends[:-1])], ends)

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of lower-case words and punctuation, and where those of each part end."""
        joined = " ".join(parts)
        ids = self._ids(self.ascii_parts if joined.isascii() else self.parts, joined)
        return ids, np.flatnonzero(self.ends_word[ids]) + 1

    @staticmethod
    def _ids(library: Tokenizer, text: str) -> np.ndarray:
        return np.array(library.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.int32)

    def _remember(self, runs: list[str], ids: np.ndarray, starts: list[int], ends: list[int]) -> None:
        packed, size = ids.tobytes(), ids.itemsize
        self.update(zip(runs, (packed[a * size: b * size] for a, b in zip(starts, ends)), strict=True))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; null counts as empty."""
        runs = self.runs(text)
        new = [run for run in set(runs) if run not in self and len(run) <= LONGEST_KNOWN]
        if new and self._BETWEEN not in text:
            self._learn(new)
        return np.frombuffer(b"".join(map(self.__getitem__, runs)), dtype=np.int32)

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many texts (null counts as empty), and the bounds of each text in them.

        Each different run is looked at once for all texts, and each word once for
        all runs that it forms with the punctuation after it.
        """
        texts = pc.fill_null(texts, "")
        if pc.any(pc.match_substring_regex(texts, f"[{self._SEPARATORS}]")).as_py():
            runs = pa.array([self.runs(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        else:
            runs = pc.utf8_split_whitespace(texts)
        places = runs.flatten().dictionary_encode()
        word, after = pc.extract_regex(places.dictionary, self._CASED_WORD).flatten()
        other = word.is_null().to_numpy(zero_copy_only=False)
        parts = pa.concat_arrays([pc.utf8_lower(word), after]).dictionary_encode()

        # ids of every part, of every other run, and of nothing
        ids, lengths = self._ids_of(parts.dictionary.to_pylist(), places.dictionary.filter(word.is_null()).to_pylist())
        first, second = parts.indices.fill_null(len(lengths) - 1).to_numpy().reshape(2, -1).copy()
        first[other] = len(parts.dictionary) + np.arange(other.sum())
        halves = _lists(lengths, ids).take(pa.array(np.column_stack([first, second]).ravel()))
        known = pa.ListArray.from_arrays(halves.offsets.to_numpy()[::2], halves.values)
        found = known.take(places.indices)
        return found.values.to_numpy(), found.offsets.to_numpy()[runs.offsets.to_numpy()]

    def _ids_of(self, parts: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts and other runs, and how many each has; the last entry has none."""
        lengths = np.zeros(len(parts) + len(others) + 1, dtype=np.int32)
        found = [np.empty(0, dtype=np.int32)]
        for at in range(0, len(parts), WORDS_AT_ONCE):
            some = parts[at: at + WORDS_AT_ONCE]
            ids, ends = self._encode_parts([p for p in some if p])
            lengths[at: at + len(some)][[bool(p) for p in some]] = np.diff(ends, prepend=0)
            found.append(ids)
        for at in range(0, len(others), WORDS_AT_ONCE):
            some = others[at: at + WORDS_AT_ONCE]
            new = [run for run in some if run not in self and len(run) <= LONGEST_KNOWN and self._BETWEEN not in run]
            if new:
                self._learn(new)
            ids = [np.frombuffer(self[run], dtype=np.int32) for run in some]
            lengths[len(parts) + at: len(parts) + at + len(some)] = [len(i) for i in ids]
            found += ids
        return np.concatenate(found), lengths


def _lists(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)


@lru_cache(maxsize=2)
def _library_runs(path: str) -> LibraryRuns:
    return LibraryRuns(path)


def library_encoder(tokenizer_dir: str | None = None) -> LibraryRuns:
    """This process's encoder by the library."""
    return _library_runs(vocabulary_path(tokenizer_dir))


def encode_texts(df: DataFrame, text: str = "text", into: str = "token_ids",
                 tokenizer_dir: str | None = None) -> DataFrame:
    """Adds the token ids of a text column (null and empty: no ids).

    Texts are encoded whole, whatever their length.  Other columns stay; a
    column already named ``into`` is replaced.
    """
    @F.pandas_udf("array<int>")
    def ids_of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(tokenizer_dir)
        for batch in texts:
            yield pd.Series([own.encode(t) for t in batch], dtype=object)

    return df.withColumn(into, ids_of(F.col(text)))


def encode_and_decode(df: DataFrame, text: str = "text", ids: str = "token_ids", into: str = "decoded",
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Adds the token ids of a text column and the text they decode to, with one encoder per worker."""
    @F.arrow_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(tokenizer_dir)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):  # ids and text take more room than the batch itself
                found = [own.encode(t.as_py()) for t in batch.slice(at, ROWS_AT_ONCE)]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(ends, np.concatenate(found)),
                     pa.array([own.decode(x.tolist()) for x in found], pa.string())], ["ids", "decoded"])

    return (with_computed(df, "__both", both(F.col(text)))
            .withColumns({ids: F.col("__both.ids"), into: F.col("__both.decoded")}).drop("__both"))


def decode_ids(df: DataFrame, ids: str = "token_ids", into: str = "decoded",
               tokenizer_dir: str | None = None) -> DataFrame:
    """Adds the text of a column of token ids (null and empty: the empty text)."""
    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(tokenizer_dir)
        for batch in batches:
            yield pd.Series(["" if x is None else own.decode(x.tolist()) for x in batch], dtype=object)

    return df.withColumn(into, text_of(F.col(ids)))
