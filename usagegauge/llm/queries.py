"""The operators applied to the tables of a source folder.

Each function takes the session and the folder and returns a row per document,
piece or query, with digests in place of long texts and lists.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagegauge.llm import (bpe, chats, fingerprints, language, near_duplicates, neighbours, packing, privacy,
                            repeats, search, secret_scan, toxicity)
from usagegauge.llm import vector_codes as vector_codes_of
from usagegauge.llm.tables import read_table


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)


def _fold(key: str, folds: int) -> Column:
    """A stable fold of a row, from the CRC-32 of its key's text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    out = bpe.encode_and_decode(docs)
    return out.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                      _sha256(F.array_join("token_ids", " ")).alias("ids_sha256"),
                      _sha256(F.col("decoded")).alias("decoded_sha256"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a fourth of them is held out of fitting."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold("doc_id", 4) == 2
    model = language.fit(docs.where(~held_out), F.col("lang"))
    return (language.identify(docs, model, score="score")
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is held out of fitting."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 5) == 0
    model = toxicity.fit_labelled(docs.where(~held_out), read_table(spark, source_dir, "labels").where(~held_out))
    return (toxicity.score(docs, model, into="score")
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(docs).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def deduplicated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate component of every document, and the one document kept of each."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_components(docs)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _counts(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    found = F.transform(spans, lambda s: s["kind"])
    return [F.size(F.array_remove(F.transform(found, lambda k: k == kind), False)).cast("long").alias(f"n_{kind}")
            for kind in kinds]


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identifiers and disclosing terms of every document, with counts per kind."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return privacy.find_disclosures(docs).select(
        "doc_id", *_counts("identifiers", privacy.KINDS), _sha256(_listed(F.col("identifiers"))).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document, with counts of the general kinds."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    kinds = tuple(r.kind for r in secret_scan.BASE_RULES)
    general = F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return secret_scan.find_secrets(docs).select(
        "doc_id", *_counts("secrets", kinds), _sha256(_listed(general)).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    printed = lambda s: F.array_join(F.transform(s, lambda x: F.lower(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)))), " ")
    return fingerprints.edited_fingerprints(docs).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), _sha256(F.col("edited_text")).alias("edited_sha256"),
        printed("signatures").alias("fingerprint"), printed("edited_signatures").alias("edited_fingerprint"),
        fingerprints.likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        fingerprints.likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest_neighbours(read_table(spark, source_dir, "embeddings"), F.col("id") % 20 == 0)


def chat_transcripts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transcripts of all logged conversations that no longer one begins with."""
    return chats.chat_transcripts(read_table(spark, source_dir, "conversations"))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short code of every vector, with its error and that of all vectors of its label."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = vector_codes_of.compress_vectors(vectors)
    per_label = coded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (coded.join(per_label, coded["label"].eqNullSafe(per_label["label"]))
            .select("vec_id", F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"),
                    "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere too."""
    found = repeats.remove_repeated_passages(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), _sha256(F.col("kept")).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.search_documents(read_table(spark, source_dir, "documents").select("doc_id", "text"),
                                   read_table(spark, source_dir, "benchmark"))
