"""Chat transcripts from logged conversations, without superseded snapshots.

A chat is often logged anew after each turn, so that most logged conversations
only repeat the beginning of a longer one.  Every beginning of every
conversation gets a hash that rolls from turn to turn; a conversation whose
whole hash is that of another one's beginning is dropped, and of equal
conversations the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagegauge.llm.tables import written

#: Turns whose hashes roll together in one task, and that are rendered as one
#: segment, so that a conversation of any length is spread over tasks.
SEGMENT_TURNS = 256

_KEY = ["turns", "hash_a", "hash_b"]


def _clean(df: DataFrame) -> DataFrame:
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    return df.select("conv_id", turn.alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"),
                     F.floor(turn / SEGMENT_TURNS).cast("long").alias("segment"))


def prefix_hashes(df: DataFrame) -> DataFrame:
    """The number of turns and the hash of each conversation up to each turn.

    A hash combines the turns' own ones by exclusive or, so those of segments
    combine too.  ``last`` marks the whole conversation.  Repeated rows count once.
    """
    hashed = written(_clean(df).select("conv_id", "segment", "turn", F.xxhash64("turn", "role", "text").alias("a"),
                                       F.xxhash64("text", "role", "turn").alias("b")).distinct(), "turns")
    segments = hashed.groupBy("conv_id", "segment").agg(
        F.count("*").alias("n"), F.bit_xor("a").alias("xa"), F.bit_xor("b").alias("xb"))
    before = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("conv_id").orderBy(F.desc("segment"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    segments = segments.select("conv_id", F.col("segment"), zero(F.sum("n").over(before)).alias("n0"),
                               zero(F.bit_xor("xa").over(before)).alias("a0"),
                               zero(F.bit_xor("xb").over(before)).alias("b0"), "n",
                               (F.row_number().over(after) == 1).alias("final"))
    order = Window.partitionBy("conv_id", "segment").orderBy("turn", "a")
    rolling = hashed.select("conv_id", "segment", F.row_number().over(order).alias("i"),
                            F.bit_xor("a").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("xa"),
                            F.bit_xor("b").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("xb"))
    return rolling.join(segments, ["conv_id", "segment"]).select(
        "conv_id", (F.col("n0") + F.col("i")).alias("turns"), F.col("a0").bitwiseXOR(F.col("xa")).alias("hash_a"),
        F.col("b0").bitwiseXOR(F.col("xb")).alias("hash_b"), (F.col("final") & (F.col("i") == F.col("n"))).alias("last"))


def maximal_conversations(df: DataFrame) -> DataFrame:
    """Ids of the conversations that no longer one begins with, and their ``turns``."""
    prefixes = written(prefix_hashes(df), "prefixes")
    whole = prefixes.where("last").groupBy(*_KEY).agg(F.min("conv_id").alias("conv_id"))
    return whole.join(prefixes.where("NOT last").select(*_KEY).distinct(), _KEY, "left_anti").select("conv_id", "turns")


def _escaped(text: Column) -> Column:
    """Text in which no marker can begin, so that a turn cannot pass for others."""
    return F.replace(text, F.lit("<|"), F.lit("<\\|"))


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|"), _escaped(turn["role"]), F.lit("|>\n"), _escaped(turn["text"]), F.lit("<|end|>\n"))


def chat_transcripts(df: DataFrame) -> DataFrame:
    """Renders the maximal conversations: ``conv_id``, ``segment``, ``turns``, ``text``.

    A segment holds up to 256 consecutive turn numbers, in order.  Turns without
    a number come first, a missing role is ``unknown`` and a missing text empty;
    ``<|`` inside a role or text becomes ``<\\|``;
    rows without a conversation id are left out.
    """
    df = df.where("conv_id IS NOT NULL")
    kept = written(maximal_conversations(df), "maximal").select("conv_id")
    return (_clean(df).join(kept, "conv_id", "left_semi").groupBy("conv_id", "segment")
            .agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("t"))
            .select("conv_id", "segment", F.size("t").cast("long").alias("turns"),
                    F.array_join(F.transform("t", _rendered), "").alias("text")))
