"""Language identification that sums over every segmentation of a word.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum, over all ways to cut it into pieces, of the
product of their probabilities, computed by a forward pass; a text is the product
of its words.  The piece probabilities are fitted by expectation maximisation.
"""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from usagegauge.llm.tables import written

VOCABULARY = "piece_bpe_32k.model"
UNDETERMINED = "und"
WORDS = re.compile(r"[^\W\d_]+")

#: About as many texts of each language are used for fitting at most.
MAX_TEXTS = 800
ROUNDS = 4

#: Longer words hardly repeat: they are scored anew each time and not used for fitting.
LONGEST_KNOWN = 32

_MARK = "▁"  # stands before a word, as in the vocabulary
_UNKNOWN = 1e-7  # probability of a letter the vocabulary lacks

#: Words a worker remembers, in a table of fixed size.
_CACHE_SIZE = 200_000

#: Texts whose words a worker holds at one time; words take far more room than their text.
_TEXTS_AT_ONCE = 1000

#: Values below this are scaled up by its inverse, so that long words do not vanish.
_TINY = 1e-100


@lru_cache(maxsize=2)
def vocabulary(tokenizer_dir: str | None = None) -> tuple[dict[str, int], int]:
    """Lower-case letter pieces with their numbers, and the longest length."""
    model = SentencePieceProcessor(model_file=os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    kept = sorted({p for p in pieces if (w := p.removeprefix(_MARK)).isalpha() and w == w.lower()} | {_MARK})
    return {p: i for i, p in enumerate(kept)}, max(map(len, kept))


def _extended(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """64-bit hashes of strings that are one letter longer."""
    hashes = (hashes + letters) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(32))


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length: a row per position, a column per word."""
    return np.array(words).view(np.uint32).reshape(len(words), -1).T.astype(np.uint64)


@lru_cache(maxsize=2)
def _hashed_vocabulary(tokenizer_dir: str | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of all pieces, their numbers, and which leading 20 bits occur."""
    number, _ = vocabulary(tokenizer_dir)
    pieces, hashes = list(number), np.zeros(len(number), dtype=np.uint64)
    for _, rows in _by_length(pieces):
        for letters in _letters([pieces[r] for r in rows]):
            hashes[rows] = _extended(hashes[rows], letters)
    order, leading = np.argsort(hashes), np.zeros(1 << 20, dtype=bool)
    leading[hashes >> np.uint64(44)] = True
    return hashes[order], order, leading


def words_of(text: str | None) -> list[str]:
    """The lower-case words of a text (runs of letters), marked at their start."""
    words = WORDS.findall((text or "").lower())
    if not all(map(str.isalpha, words)):  # numbers such as \u00bd are no letters
        words = "".join(c if c.isalpha() else " " for c in " ".join(words)).split()
    return [_MARK + w for w in words]


def distinct_words(texts: Iterable[str | None]) -> tuple[list[list[str]], Iterable[str]]:
    """The words of each text, and every word once; a word that occurs again takes no further memory."""
    met: dict[str, str] = {}
    return [[met.setdefault(w, w) for w in words_of(text)] for text in texts], met.keys()


class Segmentations:
    """Sums over all segmentations of words, for all languages at once.

    ``probabilities`` has a row per piece and a column per language.
    """

    def __init__(self, probabilities: np.ndarray, tokenizer_dir: str | None = None):
        self.longest = vocabulary(tokenizer_dir)[1]
        self.hashes, self.numbers, self.leading = _hashed_vocabulary(tokenizer_dir)
        unknown = np.full((1, probabilities.shape[1]), _UNKNOWN)
        self.p = np.vstack([probabilities, unknown])

    def _pieces(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Start and end of each span that is a piece in some of the words, with those rows and their pieces.

        The words have one length.  Spans are looked up by their 64-bit hashes.
        """
        hashes = np.zeros((self.longest, len(words)), dtype=np.uint64)
        for end, letters in enumerate(_letters(words), 1):
            hashes[(end - 1) % self.longest] = 0
            hashes[:end] = _extended(hashes[:end], letters)
            for start in range(max(0, end - self.longest), end):
                own = hashes[start % self.longest]
                rows = np.flatnonzero(self.leading[own >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.hashes, own[rows]), len(self.hashes) - 1)
                same = self.hashes[at] == own[rows]
                rows, found = rows[same], self.numbers[at[same]]
                if end - start == 1 and len(rows) < len(words):  # other letters are unknown ones
                    every = np.full(len(words), len(self.p) - 1)
                    every[rows] = found
                    rows, found = np.arange(len(words)), every
                if len(rows):
                    yield start, end, rows, found

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Log probability of each word (row) in each language (column)."""
        out = np.zeros((len(words), self.p.shape[1]))
        for length, rows in _by_length(words):
            # only the last few positions are needed; each language has its own scale
            forward = np.zeros((self.longest + 1, len(rows), self.p.shape[1]))
            forward[0], scale, at = 1, np.zeros(forward.shape[1:]), 0
            for start, end, some, found in self._pieces([words[r] for r in rows]):
                if end != at:
                    small = forward[at % len(forward)] < _TINY
                    if small.any():
                        forward[:, small] /= _TINY
                        scale[small] += math.log(_TINY)
                    at = end
                    forward[at % len(forward)] = 0
                forward[end % len(forward), some] += forward[start % len(forward), some] * self.p[found]
            out[rows] = np.log(forward[length % len(forward)]) + scale
        return out

    def expected_counts(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """Expected uses of each piece; ``weights`` has a word's count per language."""
        counts = np.zeros_like(self.p)
        for length, rows in _by_length(words):
            spans = list(self._pieces([words[r] for r in rows]))
            forward = np.zeros((length + 1, len(rows), self.p.shape[1]))
            backward = np.zeros_like(forward)
            forward[0] = backward[length] = 1
            for start, end, some, found in spans:
                forward[end, some] += forward[start, some] * self.p[found]
            for start, end, some, found in sorted(spans, key=lambda s: -s[0]):
                backward[start, some] += backward[end, some] * self.p[found]
            share = weights[rows] / np.maximum(forward[length], 1e-300)
            for start, end, some, found in spans:
                np.add.at(counts, found, forward[start, some] * self.p[found] * backward[end, some] * share[some])
        return counts[:-1]


def _by_length(words: list[str]) -> Iterator[tuple[int, list[int]]]:
    rows = defaultdict(list)
    for row, word in enumerate(words):
        rows[len(word)].append(row)
    for length, of_length in rows.items():
        for at in range(0, len(of_length), 4096):
            yield length, of_length[at: at + 4096]


@dataclass
class LanguageModel:
    """The languages and the probability of each piece (row) in each of them (column)."""

    languages: list[str]
    probabilities: np.ndarray


def fit(df: DataFrame, language: Column, text: str = "text", key: str = "doc_id",
        max_texts: int = MAX_TEXTS, rounds: int = ROUNDS, tokenizer_dir: str | None = None) -> LanguageModel:
    """Fits piece probabilities on about ``max_texts`` texts per language, drawn by ``key``.

    Rows without a language or text are left out; with none left the model knows
    no language and finds every text undetermined.
    """
    rows = df.select(language.alias("lang"), F.col(text).alias("text"),
                     (F.xxhash64(key) / F.lit(2.0**64) + 0.5).alias("draw")).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages, number = sorted(sizes), len(vocabulary(tokenizer_dir)[0])
    if not languages:
        return LanguageModel([], np.zeros((number, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, max_texts / n)])

    @F.udf("array<string>", useArrow=True)
    def words(t: str) -> list[str]:
        return [w for w in words_of(t) if len(w) <= LONGEST_KNOWN]

    counted = written(rows.where(F.col("draw") <= share[F.col("lang")])
                      .select("lang", F.explode(words("text")).alias("word")).groupBy("lang", "word").count(),
                      "language-words")
    place = {lang: i for i, lang in enumerate(languages)}
    p = np.full((number, len(languages)), 1 / number)
    for _ in range(rounds):
        def uses(batches: Iterator[pd.DataFrame], p: np.ndarray = p) -> Iterator[pd.DataFrame]:
            model, total = Segmentations(p, tokenizer_dir), np.zeros_like(p)
            for batch in batches:
                weights = np.zeros((len(batch), len(languages)))
                weights[np.arange(len(batch)), batch["lang"].map(place)] = batch["count"]
                total += model.expected_counts(batch["word"].tolist(), weights)
            piece, lang = np.nonzero(total)
            yield pd.DataFrame({"piece": piece, "lang": lang, "n": total[piece, lang]})

        found = (counted.mapInPandas(uses, "piece long, lang long, n double")
                 .groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas())
        counts = np.full_like(p, 0.01)
        counts[found["piece"], found["lang"]] += found["n"]
        p = counts / counts.sum(axis=0)
    return LanguageModel(languages, p)


def identify(df: DataFrame, model: LanguageModel, text: str = "text", language: str = "lang_pred",
             score: str = "lang_score", tokenizer_dir: str | None = None) -> DataFrame:
    """Adds the likeliest language of each whole text and its posterior probability.

    A text that is null or has no letter is ``und`` with score 0.
    """
    @F.arrow_udf("language string, score double")
    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sums = Segmentations(model.probabilities, tokenizer_dir)
        row_of: dict[str, int] = {}
        table = np.zeros((_CACHE_SIZE, len(model.languages)))
        texts_with = np.zeros(_CACHE_SIZE, dtype=np.int32)

        def learn(words: set[str]) -> None:
            """Puts words, at most half a table of them, into the table.

            If it is full, words met in one text only are forgotten first.
            """
            new = [w for w in words if w not in row_of]
            if len(row_of) + len(new) > _CACHE_SIZE:
                kept = [w for w, row in row_of.items() if texts_with[row] > 1]
                kept = kept if len(kept) <= _CACHE_SIZE // 2 else []
                table[:len(kept)] = table[[row_of[w] for w in kept]]
                texts_with[:] = 0
                row_of.clear()
                row_of.update(zip(kept, range(len(kept))))
                new = [w for w in words if w not in row_of]
            if new:
                table[len(row_of): len(row_of) + len(new)] = sums.log_probabilities(new)
                row_of.update(zip(new, range(len(row_of), len(row_of) + len(new))))

        def total_of(words: list[str]) -> np.ndarray:
            """Log probability of a text in each language."""
            total = 0.0
            for at in range(0, len(words), _CACHE_SIZE // 2):
                part = words[at: at + _CACHE_SIZE // 2]
                rows = [row_of.get(w, -1) for w in part]
                if min(rows) < 0:
                    long = [w for w in part if len(w) > LONGEST_KNOWN]
                    part = [w for w in part if len(w) <= LONGEST_KNOWN]
                    learn(set(part))
                    rows = [row_of[w] for w in part]
                    total = total + sums.log_probabilities(long).sum(axis=0)
                texts_with[rows] += 1
                total = total + table[rows].sum(axis=0)
            return total

        for batch in batches:
            for start in range(0, len(batch), _TEXTS_AT_ONCE):
                texts, together = distinct_words(t.as_py() if model.languages else None
                                                 for t in batch.slice(start, _TEXTS_AT_ONCE))
                # the new words of many texts are scored together
                together = {w for w in together if len(w) <= LONGEST_KNOWN}
                if len(together) <= _CACHE_SIZE // 2:
                    learn(together)
                languages, scores = [], []
                for words in texts:
                    if words:
                        total = total_of(words)
                        top = int(total.argmax())
                    languages.append(model.languages[top] if words else UNDETERMINED)
                    scores.append(1 / math.fsum(np.exp(total - total[top])) if words else 0.0)
                yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                                 ["language", "score"])

    found = df.withColumn("__found", best(F.col(text)))
    return (found.withColumns({language: F.col("__found.language"), score: F.col("__found.score")})
            .drop("__found"))
