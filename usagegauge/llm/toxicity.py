"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Only the mark "toxic" is trusted; every other text counts as unlabelled, which
may hide toxic ones.  A linear model is fitted by minimising the non-negative
positive-unlabelled risk ``p E+[l(f)] + max(0, Eu[l(-f)] - p E+[l(-f)])``, where
``p`` is the share of toxic texts and ``l`` the logistic loss.

Features are the distinct words of a text and the beginnings of words, so that
unseen endings of a known stem still count.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagegauge.llm.tables import written

WORDS = re.compile(r"[^\W\d_]+")
BEGINNINGS = (3, 4, 5, 6)

#: The most examples of each kind the classifier is fitted on.
MAX_POSITIVE = 2_000
MAX_UNLABELLED = 6_000

#: A feature must occur in this many toxic examples, and this many times as
#: often in them as in unlabelled text.
MIN_TEXTS = 5
MIN_RATIO = 2.5

_CACHE_SIZE = 500_000


def features(word: str) -> list[str]:
    """A lower-case word and its beginnings."""
    return ["=" + word, *(word[:n] for n in BEGINNINGS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Weights per feature, and the bias; without examples it scores everything 0."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -math.inf

    def score(self, text: str | None, known: dict[str, float]) -> float:
        """The estimated probability that a text is toxic (null: empty).

        ``known`` keeps the weights of words already met.
        """
        total = self.bias
        for word in set(WORDS.findall((text or "").lower())):
            weight = known.get(word)
            if weight is None:
                if len(known) >= _CACHE_SIZE:
                    known.clear()
                weight = known[word] = sum(self.weights.get(f, 0.0) for f in features(word))
            total += weight
        return 1 / (1 + math.exp(min(-total, 700))) if total > -700 else 0.0


def fit_risk(examples: list[np.ndarray], positive: np.ndarray, features: int, prior: float, steps: int = 200,
             rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk (Adam steps).

    ``examples`` lists the features each example has, ``positive`` marks the
    confirmed ones.  When the risk of unlabelled text, less the toxic share
    hidden in it, turns negative, the step goes back along that part, which
    keeps the model from merely memorising the confirmed examples.
    """
    held = [np.append(e, features) for e in examples]  # the last weight is the bias
    sizes = np.array([len(e) for e in held])
    columns, starts = np.concatenate(held), np.cumsum(sizes) - sizes
    share = np.where(positive, 1 / positive.sum(), 1 / (~positive).sum())
    w, m, v = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    w[-1] = -1.0
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -60, 60)))
    slope = lambda of_example: np.bincount(columns, np.repeat(of_example * share, sizes), minlength=features + 1)
    for step in range(1, steps + 1):
        f = np.add.reduceat(w[columns], starts)
        loss = np.logaddexp(0, f)
        rest = loss[~positive].mean() - prior * loss[positive].mean()
        of_rest = slope(np.where(positive, -prior, 1) * sigmoid(f))
        g = -of_rest if rest < 0 else of_rest - prior * slope(positive * sigmoid(-f))
        g = g + decay * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_labelled(df: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                 max_positive: int = MAX_POSITIVE, max_unlabelled: int = MAX_UNLABELLED) -> ToxicityModel:
    """Fits a model on rows of ``df`` that ``labels`` covers (columns ``key``, ``toxic``).

    Examples are at most about ``max_positive`` toxic rows and ``max_unlabelled``
    rows taken whatever their mark, drawn by ``key``.  Only ids meet the labels;
    texts are fetched for the drawn rows, and only useful features of them reach
    the driver.  Without a toxic or an unlabelled row the model scores everything 0.
    """
    marks = labels.groupBy(key).agg(F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic"))
    ids = written(df.select(key).join(marks, key).select(F.col(key).alias("id"), "toxic", F.xxhash64(key).alias("draw")),
                  "labelled-ids")
    n, n_toxic = ids.agg(F.count("*"), F.count_if("toxic")).first()
    if not n_toxic:
        return ToxicityModel()
    prior = n_toxic / n
    bound = lambda most, of: int((min(1.0, most / of) - 0.5) * (2**64 - 2**12))

    @F.udf("array<string>", useArrow=True)
    def all_features(t: str | None) -> list[str]:
        return list({f for w in set(WORDS.findall((t or "").lower())) for f in features(w)})

    kinds = F.array_compact(F.array(
        F.when(F.col("toxic") & (F.col("draw") <= bound(max_positive, n_toxic)), F.lit(True)),
        F.when(F.xxhash64("draw") <= bound(max_unlabelled, n), F.lit(False))))
    drawn = ids.select("id", kinds.alias("kinds")).where(F.size("kinds") > 0).dropDuplicates(["id"])
    # the drawn ids are as few as the two limits say, whatever the table's size
    sample = written(df.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(drawn), "id")
                     .select("kinds", all_features("text").alias("features")), "toxicity-sample")
    examples = sample.select(F.explode("kinds").alias("positive"), "features")
    sizes = {r["positive"]: r["count"] for r in examples.groupBy("positive").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    useful = (examples.select("positive", F.explode("features").alias("feature"))
              .groupBy("feature").agg(F.count_if("positive").alias("p"), F.count_if(~F.col("positive")).alias("u"))
              .where((F.col("p") >= min(MIN_TEXTS, sizes[True]))
                     & (F.col("p") / sizes[True] >= MIN_RATIO * (F.col("u") + 1) / (sizes[False] + 1))))
    names = sorted(r["feature"] for r in useful.select("feature").collect())
    if not names:
        return ToxicityModel()
    place = {f: i for i, f in enumerate(names)}

    @F.udf("array<int>", useArrow=True)
    def useful_features(found: list[str]) -> list[int]:
        return sorted(place[f] for f in found if f in place)

    held = examples.select("positive", useful_features("features").alias("f")).toPandas()
    weights, bias = fit_risk([np.asarray(f, dtype=np.int64) for f in held["f"]], held["positive"].to_numpy(dtype=bool),
                             len(names), prior)
    return ToxicityModel(dict(zip(names, weights.tolist())), bias)


def score(df: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Adds the estimated probability (0 to 1) that each whole text is toxic.

    Null and empty texts get the score of a text without words.
    """
    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for batch in batches:
            yield pd.Series([model.score(t, known) for t in batch], dtype="float64")

    return df.withColumn(into, scores(F.col(text)))
