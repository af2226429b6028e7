"""Secret scans with a trigram index.

Every rule is a regular expression.  From it follow literals that each match must
contain, and from those the trigrams a text must have.  An inverted index lists
the texts per trigram; intersecting the lists leaves few candidates, on which the
expression itself runs.  Rules without such literals run on every text.

All work on texts is done by built-in SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as node
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagegauge.llm.tables import with_computed, written

#: Alternative spellings of a literal before it is cut short.
MAX_SPELLINGS = 32

# Matches whose lengths are summed ahead of those after them.
_BLOCK = 128


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches count if ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The general rules.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

#: Published formats of access tokens and keys.
FORMAT_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)

RULES = BASE_RULES + FORMAT_RULES


def required_literals(pattern: str) -> list[set[str]]:
    """Sets of lower-case literals; a match contains one of each set.

    Sets with a literal shorter than a trigram are left out, as they exclude
    nothing.
    """
    required: list[set[str]] = []

    def close(spellings: set[str]) -> None:
        if all(len(s) >= 3 for s in spellings):
            required.append(spellings)

    def walk(items, before: set[str]) -> set[str]:
        """The spellings of what directly precedes the next item."""
        for op, value in items:
            if op is node.LITERAL:
                after = {chr(value).lower()}
            elif op is node.SUBPATTERN:
                exact = spelled(value[3])
                if exact is None:
                    before = walk(value[3], before)
                    continue
                after = exact
            else:
                after = spelled([(op, value)])
            if after is not None and len(before) * len(after) <= MAX_SPELLINGS:
                before = {b + a for b in before for a in after}
                continue
            close(before)
            before = after or {""}
            if op is node.MAX_REPEAT and value[0] > 0 and after is None:
                close(walk(value[2], {""}))
        return before

    def spelled(items) -> set[str] | None:
        """All spellings of the items, or None if there are too many."""
        out = {""}
        for op, value in items:
            if op is node.LITERAL:
                found = {chr(value).lower()}
            elif op is node.SUBPATTERN:
                found = spelled(value[3])
            elif op is node.BRANCH:
                each = [spelled(b) for b in value[1]]
                found = None if None in each else set().union(*each)
            elif op is node.IN and all(o is node.LITERAL for o, _ in value):
                found = {chr(v).lower() for _, v in value}
            elif op is node.MAX_REPEAT and value[1] == 1:
                inner = spelled(value[2])
                found = None if inner is None else inner | ({""} if value[0] == 0 else set())
            else:
                found = None
            if found is None or len(out) * len(found) > MAX_SPELLINGS:
                return None
            out = {a + b for a in out for b in found}
        return out

    close(walk(parser.parse(pattern), {""}))
    return required


def trigrams(literal: str) -> list[str]:
    """The distinct trigrams of a literal."""
    return sorted({literal[i: i + 3] for i in range(len(literal) - 2)})


def matches(text: Column, rule: Rule) -> Column:
    """Spans of a rule's leftmost matches that do not overlap, in code points.

    Positions follow from the lengths of the matches and of the gaps between
    them, summed by blocks.  Matches whose group is too short are dropped.
    """
    def lengths(parts: Column) -> Column:
        return F.transform(parts, F.length)

    def once(value: Column, use) -> Column:
        # inside a one-element array a value is computed once, however often it is used
        return F.transform(F.array(value), use)[0]

    def total(a: Column) -> Column:
        return F.aggregate(a, F.lit(0), lambda x, y: x + y)

    def spans(f: Column) -> Column:
        steps = F.zip_with(f["lengths"], F.slice(f["gaps"], 1, F.size(f["lengths"])), lambda x, y: x + y)
        return once(steps, lambda own: once(blocks(own), lambda sums: F.transform(f["counted"], lambda counts, i: F.when(
            counts >= rule.least, span(f, own, sums, i)))))

    def blocks(steps: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(steps) / _BLOCK).cast("int")),
                           lambda b: total(F.slice(steps, b * _BLOCK + 1, F.lit(_BLOCK))))

    def span(f: Column, steps: Column, sums: Column, i: Column) -> Column:
        block = F.floor(i / _BLOCK).cast("int")
        start = (total(F.slice(sums, F.lit(1), block)) + total(F.slice(steps, block * _BLOCK + 1, i - block * _BLOCK))
                 + F.get(f["gaps"], i))
        return F.struct(F.lit(rule.kind).alias("kind"), start.alias("start"), (start + F.get(f["lengths"], i)).alias("end"))

    pattern = F.lit(rule.pattern)
    found = F.struct(lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("lengths"),
                     lengths(F.split(text, rule.pattern, -1)).alias("gaps"),
                     lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("counted"))
    return F.filter(once(found, spans), lambda s: s.isNotNull())


def candidates(df: DataFrame, rules: tuple[Rule, ...], text: str = "text", key: str = "doc_id") -> DataFrame:
    """The texts that may match rules with required literals: ``key`` and ``rules``.

    The index holds the trigrams that the rules ask for.
    """
    spark = df.sparkSession
    asked = [(rule.kind, n, literal, t) for rule in rules for n, literals in enumerate(required_literals(rule.pattern))
             for literal in sorted(literals) for t in trigrams(literal)]
    terms = spark.createDataFrame(asked, "rule string, part int, literal string, trigram string")
    lower = with_computed(df.select(F.col(key).alias("id"), text), "lower", F.lower(text))
    postings = lower.select("id", F.explode(F.array_compact(F.array(
        *[F.when(F.col("lower").contains(t), F.lit(t)) for t in sorted({a[3] for a in asked})]))).alias("trigram"))
    literals = terms.groupBy("rule", "part", "literal").agg(F.count("*").alias("needed"))
    parts = terms.groupBy("rule").agg(F.countDistinct("part").alias("parts"))
    # the rules' terms are few whatever the data
    hits = (postings.distinct().join(F.broadcast(terms), "trigram").groupBy("id", "rule", "part", "literal").count()
            .join(F.broadcast(literals), ["rule", "part", "literal"]).where("count = needed"))
    return (hits.groupBy("id", "rule").agg(F.countDistinct("part").alias("found"))
            .join(F.broadcast(parts), "rule").where("found = parts")
            .groupBy("id").agg(F.collect_set("rule").alias("rules")).withColumnRenamed("id", key))


def find_secrets(df: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The secrets of every whole text: ``key`` and ``secrets``, by start and rule order.

    Null and empty texts have none.  Rows that repeat a key, or lack one, are
    kept and searched like any other.
    """
    indexed = tuple(r for r in rules if required_literals(r.pattern))
    found = written(candidates(df, indexed, text, key), "candidates").withColumnRenamed(key, "__key")
    own = df.select(key, text).join(found, F.col(key).eqNullSafe(F.col("__key")), "left")
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    spans = [F.when(F.array_contains("rules", r.kind) if r in indexed else F.col(text).rlike(r.pattern),
                    matches(F.col(text), r)).otherwise(none) for r in rules]
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    ranked = F.array_sort(F.transform(F.concat(*[F.coalesce(s, none) for s in spans]), lambda s: F.struct(
        s["start"].alias("start"), order[s["kind"]].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return with_computed(own, "secrets", F.transform(ranked, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))).select(key, "secrets")
