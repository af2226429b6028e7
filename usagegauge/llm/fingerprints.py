"""Fingerprints of texts from chains of content words after common words.

Common words stand all over a text's own sentences but rarely in tables, menus or
code.  Each one is an anchor, and the content words that follow it form a
signature.  The set of signatures is the text's fingerprint; an edit changes only
the signatures near it.  So that texts without common words have fingerprints too,
about one in eight of all other words is an anchor as well, chosen by its hash.

All work on texts is done by built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagegauge.llm.tables import with_computed, written

# frequent function words of English, French, German and Spanish
COMMON_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "is", "it", "of", "that", "the", "this", "to",
    "was", "with", "des", "du", "et", "la", "le", "les", "un", "une", "que", "das", "der", "die", "den", "ist", "und",
    "ein", "eine", "el", "los", "las", "y", "en", "de",
)

CHAIN = 3

#: Documents in a block whose neighbours are found together, on average.
BLOCK_DOCUMENTS = 1024


def signatures(text: Column) -> Column:
    """The distinct signatures of a text, sorted.

    A text without a chain, such as one without letters, has one signature of
    its whole; an empty or null text has none.
    """
    common = lambda w: w.isin(*COMMON_WORDS, "")

    def content(words: Column) -> Column:
        """Hashes of the content words; those that follow an anchor are odd, the others even."""
        def kept(word: Column, i: Column) -> Column:
            own = F.hash(word)
            after_anchor = common(F.get(words, i - 1)) | (own.bitwiseAND(14) == 0)
            return F.when(~common(word), F.when(after_anchor, own.bitwiseOR(1)).otherwise(own.bitwiseAND(-2)))
        return F.array_compact(F.transform(words, kept))

    def chains(hashes: Column) -> Column:
        starts = F.array_compact(F.transform(hashes, lambda h, i: F.when(h.bitwiseAND(1) == 1, i + 1)))
        return F.array_sort(F.array_distinct(F.transform(starts, lambda i: F.hash(F.slice(hashes, i, CHAIN)))))

    # one-element arrays hold what is used more than once, so that it is computed once
    found = F.array(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))
    found = F.transform(F.transform(found, content), chains)
    whole = F.when(F.length(text) > 0, F.array(F.hash(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(found, lambda s: F.when(F.size(s) > 0, s).otherwise(whole))[0]


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, 0 if it must lie below ``at_least``.

    It is never more than the smaller size over the larger, so sets of too
    different lengths are told apart without being compared.  Two empty sets
    are alike.
    """
    smaller, larger = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    similarity = common / (smaller + larger - common)
    return (F.when(larger == 0, 1.0).when((smaller == 0) | (smaller < at_least * larger), 0.0)
            .otherwise(F.when(similarity >= at_least, similarity).otherwise(0.0)))


def with_next(df: DataFrame, columns: list[str], key: str = "doc_id",
              block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Adds ``next_<column>`` of the next row by ascending ``key`` (after the last: the first).

    Rows are dealt by ranges of the key into blocks of about
    ``block_documents``, so they move once; only the first row of each block is
    also needed by the block before.  Rows without a key come first; rows that
    repeat a key follow one another, ordered by ``columns``.
    """
    low, high, n = df.agg(F.min(key), F.max(key), F.count("*")).first()
    width = max(1, ((high or 0) - (low or 0) + 1) * block_documents // max(n, 1))
    block = F.coalesce(F.floor((F.col(key) - F.lit(low or 0)) / width).cast("long"), F.lit(-1))
    tie = F.xxhash64(*columns)
    rows = df.withColumn("__block", block)
    # one small row per block from here to first_rows
    firsts = written(df.groupBy(block.alias("__block")).agg(F.min(F.struct(F.col(key).alias("k"), tie.alias("t")))
                                                            .alias("first")), "firsts")
    last = firsts.agg(F.max("__block")).first()[0]
    before = F.coalesce(F.lag("__block").over(Window.orderBy("__block")), F.lit(last))
    firsts = written(firsts.select(before.alias("__before"), "first.*"), "firsts")
    first_rows = (df.join(firsts, F.col(key).eqNullSafe(F.col("k")) & (tie == F.col("t")))
                  .select("__before", *[F.col(c).alias(f"__first_{c}") for c in columns]).dropDuplicates(["__before"]))
    order = Window.partitionBy("__block").orderBy(F.col(key), tie)
    rows = rows.withColumns({f"__next_{c}": F.lead(c).over(order) for c in columns} |
                            {"__more": F.lead(F.lit(True)).over(order)})
    return (rows.join(first_rows, F.col("__block") == F.col("__before"), "left")
            .withColumns({f"next_{c}": F.when(F.col("__more"), F.col(f"__next_{c}")).otherwise(F.col(f"__first_{c}"))
                          for c in columns})
            .drop("__block", "__before", "__more", *[f"{p}_{c}" for p in ("__next", "__first") for c in columns]))


def edited_fingerprints(df: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprints of each text, of an edited copy and of the next text.

    The edited copy has its last quarter replaced by as many characters from the
    start of the next text.  Shows how a fingerprint stands an edit and how it
    tells neighbours apart.  Null texts count as empty; an empty table gives an
    empty result.
    """
    rows = df.select(key, F.coalesce(text, F.lit("")).alias("text"))
    rows = with_next(with_computed(rows, "signatures", signatures(F.col("text"))), ["text", "signatures"], key)
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    rows = with_computed(rows, "edited_text", edited)
    return with_computed(rows, "edited_signatures", signatures(F.col("edited_text")))
