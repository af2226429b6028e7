"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of the session, the documents the stage before it kept,
and the source folder.  ``run`` writes every stage's result and reads it back, so
that a stage never computes its predecessors again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagegauge.llm import language, near_duplicates, packing, privacy, toxicity
from usagegauge.llm.tables import read_table, written

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps documents whose estimated probability of being toxic is below one half."""
    model = toxicity.fit_labelled(docs, read_table(spark, source_dir, "labels"))
    return toxicity.score(docs, model, into="__toxicity").where("__toxicity < 0.5").select(*COLUMNS)


def drop_unidentified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps documents in which one language is likelier than all others together.

    If no document names its language, there is nothing to judge by, and all
    documents with letters are kept.
    """
    model = language.fit(docs, F.col("lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*COLUMNS)
    found = language.identify(docs, model, language="__lang", score="__score")
    return found.where((F.col("__lang") != language.UNDETERMINED) & (F.col("__score") >= 0.5)).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates.

    Documents without an id, and different texts under one id, are documents of
    their own: a number made from id and text stands in for their id.
    """
    unclear = written(docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
                      .select(F.col("doc_id").alias("__unclear")), "unclear-ids")
    # positive and large, so that a document with an id of its own is kept first
    stand_in = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).bitwiseOR(F.lit(1 << 62))
    clear = F.col("doc_id").isNotNull() & F.col("__unclear").isNull()
    numbered = (docs.join(unclear, F.col("doc_id") == F.col("__unclear"), "left")
                .withColumn("__key", F.when(clear, F.col("doc_id")).otherwise(stand_in)).drop("__unclear"))
    if not unclear.isEmpty():
        numbered = written(numbered.dropDuplicates(["__key"]), "numbered")
    kept = near_duplicates.near_duplicate_components(numbered, key="__key").where("kept").select("__key")
    return numbered.join(kept, "__key", "left_semi").select(*COLUMNS)


def remove_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces personal data, and terms that give it away, in all documents."""
    spans = written(privacy.find_disclosures(docs), "disclosures")
    return privacy.sanitise(docs, spans).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs all documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near duplicates", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents of a source folder."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
