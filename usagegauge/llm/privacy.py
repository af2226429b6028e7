"""Personal data in texts, and the terms that give it away.

Identifiers (e-mail addresses, IP addresses, card and phone numbers) are found by
their form.  Other terms are judged by what they disclose: from how often a term
stands near an identifier in the whole corpus, its pointwise mutual information
with that identifier is set in relation to the information the identifier itself
carries.  A share near 1 means that knowing the term is as good as knowing the
identifier (a rare name beside one address); common words stay near 0.  Terms over
a lower threshold are generalised, those over a higher one removed.

Copies say nothing new, so a text with copies or slightly edited copies counts by
its share of them: however often a text is repeated, it adds up to about one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagegauge.llm.near_duplicates import shingle_set
from usagegauge.llm.tables import written

KINDS = ("email", "ip", "card", "phone")

#: Kinds of disclosing terms, and the share of an identifier's information from
#: which a term is of that kind.
GENERALISE, REMOVE = "term", "name"
GENERALISE_FROM, REMOVE_FROM = 0.85, 0.95

#: A term counts as near an identifier within this many words of it.  Words of
#: one or two letters are terms as well (names such as Li or Ng) but do not use up
#: this distance.
NEAR_WORDS, SHORT_WORD = 16, 2

#: Independent texts in which a term must stand near an identifier.  Copies and
#: edited copies of one text count as one.
MIN_INDEPENDENT = 3

#: Minimum shingle hashes of a text, and how many of them its copies share.
#: Texts that have only a long passage in common share fewer.
MINIMA, SHARED_MINIMA = 32, 24

#: Bits of the filter that spares terms which cannot disclose anything.
FILTER_BITS = 1 << 22

SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile("[0-9]+")
_TERM = re.compile(r"[^\W\d_]+")
_FACTORS = np.random.default_rng(87).integers(1, 2**63, size=(MINIMA, 1), dtype=np.uint64) | np.uint64(1)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Looks at each @ once: from the local part before it to its domain's end."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """Takes dotted numbers by fours; parts over 255 disqualify a match."""
    for run in _DOTTED.finditer(text):
        parts = list(_NUMBER.finditer(text, run.start(), run.end()))
        for i in range(0, len(parts) - 3, 4):
            four = parts[i: i + 4]
            if all(len(p[0].lstrip("0")) <= 3 and int(p[0].lstrip("0") or 0) <= 255 for p in four):
                yield four[0].start(), four[3].end()


def _luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def identifiers(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end of each identifier, by start and then kind (null: none).

    Matches of a kind are the leftmost ones that do not overlap; of those,
    addresses with a part over 255, cards without 12 to 19 digits or a valid
    check digit, and phone numbers without 9 to 15 digits are dropped.
    """
    text = text or ""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *span) for span in _addresses(text)]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_identifiers(df: DataFrame, text: str = "text", into: str = "identifiers") -> DataFrame:
    """Adds the identifiers of each whole text as kinds with code point positions."""
    @F.pandas_udf(SPANS)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in identifiers(t)] for t in batch],
                            dtype=object)

    return df.withColumn(into, found(F.col(text)))


def _hidden(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text in lower case, with digits in place of identifiers, so that no term lies in one."""
    parts, at = [], 0
    for _, start, end in spans:
        if end > at:
            start = max(start, at)
            parts += [text[at:start], "0" * (end - start)]
            at = end
    return _lower("".join([*parts, text[at:]]))


def _lower(text: str | None) -> str:
    """Lower case of the same length; only \u0130 would become longer."""
    return (text or "").replace("\u0130", "i").lower()


def _neighbours(text: str | None) -> set[tuple[int, str]]:
    """Each identifier (as a hash) with the terms near it, and once with an empty term."""
    spans = identifiers(text)
    if not spans:
        return set()
    terms = list(_TERM.finditer(_hidden(text, spans)))
    words = [t[0] for t in terms]
    long = [i for i, w in enumerate(words) if len(w) > SHORT_WORD]
    starts = np.array([terms[i].start() for i in long])
    found = set()
    for kind, start, end in spans:
        value = text[start:end].lower() if kind == "email" else re.sub("[^0-9.]", "", text[start:end])
        own = xxhash.xxh3_64_intdigest(f"{kind}:{value}") >> 1
        at = int(np.searchsorted(starts, start))
        first = long[at - NEAR_WORDS] if at > NEAR_WORDS else 0
        end_of_reach = long[at + NEAR_WORDS] if at + NEAR_WORDS < len(long) else len(words)
        found.update((own, term) for term in ["", *words[first:end_of_reach]])
    return found


def _copied(df: DataFrame, text: str) -> DataFrame:
    """Texts with copies or edited copies: ``digest``, ``rows`` with that text, ``weight`` of each row.

    The weight is one over the number of rows that share three quarters of the
    text's minimum shingle hashes.
    """
    @F.pandas_udf("array<long>")
    def minima(texts: pd.Series) -> pd.Series:
        sets = (shingle_set(t) for t in texts)
        return pd.Series([(s * _FACTORS).min(axis=1).view(np.int64) if len(s) else None for s in sets], dtype=object)

    signed = written(df.select(F.xxhash64(text).alias("digest"), minima(F.col(text)).alias("minima"))
                     .groupBy("digest").agg(F.count("*").alias("rows"), F.first("minima").alias("minima")), "minima")
    each = signed.select("digest", "rows", F.explode("minima").alias("minimum"))
    shared = each.groupBy("minimum").agg(F.sum("rows").alias("sharing")).where("sharing > 1")
    return written(each.join(shared, "minimum").groupBy("digest", "rows")
                   .agg(F.sort_array(F.collect_list("sharing")).alias("sharing"))
                   .where(F.size("sharing") >= SHARED_MINIMA)
                   .select("digest", "rows", (1 / F.col("sharing")[F.size("sharing") - SHARED_MINIMA]).alias("weight"))
                   .where("weight < 1"), "copied")


def _bit(term: str) -> int:
    return xxhash.xxh3_64_intdigest(term) % FILTER_BITS


def _filter(terms: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that holds every term of the table."""
    bits = F.udf(_bit, "long", useArrow=True)
    held = np.zeros(FILTER_BITS, dtype=bool)
    held[terms.select(bits("term").alias("bit")).distinct().toPandas()["bit"].to_numpy(dtype=np.int64)] = True
    return np.packbits(held)


def _terms_in(text: str, packed: np.ndarray, known: dict[str, bool]) -> Iterator[re.Match]:
    """The terms of a lower-case text that the filter holds."""
    for term in _TERM.finditer(text):
        word = term[0]
        held = known.get(word)
        if held is None:
            if len(known) >= 500_000:
                known.clear()
            bit = _bit(word)
            held = known[word] = bool(packed[bit >> 3] >> (7 - (bit & 7)) & 1)
        if held:
            yield term


def disclosing_terms(df: DataFrame, text: str = "text", key: str = "doc_id", min_independent: int = MIN_INDEPENDENT,
                     threshold: float = GENERALISE_FROM) -> DataFrame:
    """Terms with the largest share of an identifier's information they disclose.

    All counts are of independent texts in the whole table: those with the
    identifier, those with the term, and those with the term near the identifier.
    Copies add to none of them, so they neither make a term disclosing nor hide one.
    """
    @F.udf("array<struct<identifier:long,term:string>>", useArrow=True)
    def neighbours(t: str | None) -> list[tuple[int, str]]:
        return list(_neighbours(t))

    copied = _copied(df, text)
    weights = copied.select("digest", "weight")
    weight = F.coalesce("weight", F.lit(1.0))
    near = written(df.select(F.xxhash64(text).alias("digest"), F.explode(neighbours(text)).alias("n"))
                   .join(weights, "digest", "left").select("n.*", weight.alias("weight"))
                   .groupBy("identifier", "term").agg(F.sum("weight").alias("n")), "near")
    n_texts = df.count() - (copied.agg(F.sum(F.col("rows") * (1 - F.col("weight")))).first()[0] or 0)
    with_identifier = near.where("term = ''").select("identifier", F.col("n").alias("n_identifier"))
    # sums of fractions may fall short of a whole number by rounding
    together = (near.where((F.col("term") != "") & (F.col("n") >= min_independent - 1e-6))
                .select("identifier", "term", F.col("n").alias("n_both")))
    pairs = written(together.join(with_identifier, "identifier"), "pairs")
    packed = _filter(pairs)

    def count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, bool] = {}
        for batch in batches:
            counts: dict[str, float] = defaultdict(float)
            for t, own in zip(batch["text"], batch["weight"]):
                for w in {m[0] for m in _terms_in(_lower(t), packed, known)}:
                    counts[w] += own
            yield pd.DataFrame({"term": pd.Series(list(counts), dtype=object),
                                "n": pd.Series(list(counts.values()), dtype="float64")})

    with_term = (df.select(F.col(text).alias("text"), F.xxhash64(text).alias("digest"))
                 .join(weights, "digest", "left").select("text", weight.alias("weight"))
                 .mapInPandas(count_terms, "term string, n double")
                 .groupBy("term").agg(F.sum("n").alias("n_term")))
    # log(n n_both / (n_term n_identifier)) / log(n / n_identifier)
    carried = F.log(F.lit(n_texts) / F.col("n_identifier"))
    share = F.when(carried > 0, 1 - F.log(F.col("n_term") / F.col("n_both")) / carried)
    return (pairs.join(with_term, "term").groupBy("term").agg(F.max(share).alias("disclosed"))
            .where(F.col("disclosed") >= threshold))


def find_disclosures(df: DataFrame, text: str = "text", key: str = "doc_id", into: str = "spans") -> DataFrame:
    """Identifiers and disclosing terms of every whole text.

    Returns ``key``, ``digest`` (of the text), ``identifiers`` and ``into``: the
    identifiers together with the terms (kind ``term``: to generalise, ``name``:
    to remove) outside them, by start.  Null and empty texts have none, and a table without repeated
    identifiers has no disclosing terms.  Rows that repeat a key are kept.
    """
    terms = written(disclosing_terms(df, text, key), "terms")
    packed = _filter(terms)

    @F.udf("array<struct<term:string,start:int,end:int>>", useArrow=True)
    def occurrences(t: str | None) -> list[tuple[str, int, int]]:
        if not packed.any() or not t:
            return []
        return [(m[0], *m.span()) for m in _terms_in(_hidden(t, identifiers(t)), packed, {})]

    kind = F.when(F.col("disclosed") >= REMOVE_FROM, REMOVE).otherwise(GENERALISE)
    # copies of a row share its spans, so they are found once per distinct key and text
    digest = F.xxhash64(text)
    named = (df.select(F.col(key).alias("id"), digest.alias("digest"), F.explode(occurrences(text)).alias("o"))
             .select("id", "digest", "o.*").join(terms, "term")
             .groupBy("id", "digest")
             .agg(F.collect_set(F.struct(kind.alias("kind"), "start", "end")).alias("terms")))
    base = find_identifiers(df.select(F.col(key), F.col(text), digest.alias("digest")), text).drop(text)
    joined = base.join(named, base[key].eqNullSafe(named["id"]) & (base["digest"] == named["digest"]), "left")
    both = F.concat("identifiers", F.coalesce("terms", F.array().cast(SPANS)))
    in_order = F.transform(F.array_sort(F.transform(both, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.lit([*KINDS, GENERALISE, REMOVE]), s["kind"]).alias("rank"),
        s["kind"].alias("kind"), s["end"].alias("end")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return joined.select(base[key], base["digest"], "identifiers", in_order.alias(into))


def sanitise(df: DataFrame, spans: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Replaces identifiers and general terms by their kind, and drops removed terms.

    ``spans`` has ``key``, ``digest`` and ``spans`` as ``find_disclosures`` returns
    them; a row takes the spans of its own key and text.
    Overlapping spans are replaced together.  Null texts stay null.
    """
    @F.udf("string", useArrow=True)
    def clean(t: str | None, found: list | None) -> str | None:
        if not t or not found:
            return t
        out, at = [], 0
        for span in found:
            kind, start, end = span["kind"], span["start"], span["end"]
            if start >= at:
                out += [t[at:start], "" if kind == REMOVE else f"<{kind}>"]
            at = max(at, end)
        return "".join([*out, t[at:]])

    own = spans.where(F.size("spans") > 0).select(F.col(key).alias("__key"), F.col("digest").alias("__digest"),
                                                    F.col("spans").alias("__spans"))
    own = own.dropDuplicates(["__key", "__digest"])
    same = F.col(key).eqNullSafe(F.col("__key")) & (F.xxhash64(text) == F.col("__digest"))
    return df.join(own, same, "left").withColumn(text, clean(text, "__spans")).drop("__key", "__digest", "__spans")
