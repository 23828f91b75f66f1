"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and
works on all documents that the step before kept; all but the last return the
documents that stay, with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import digest_index, host_quality, language_id, near_duplicates, packing
from rosterflow.llm.pretokens import tokenizer_file
from rosterflow.llm.queries import BYTE_BPE, documents
from rosterflow.llm.staging import staged, text_of, without_ids
from rosterflow.workspace import fresh_dir


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that the labels name."""
    model = language_id.train(docs)
    return docs.where(~language_id.language_of(text_of("text"), model)["rejected"])


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a source that mostly does."""
    return without_ids(docs, host_quality.judge(docs).where(~F.col("kept")), "doc_id")


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    with digest_index.DigestIndex(spark, fresh_dir(spark, "digest-index")) as index:
        return digest_index.distinct_documents(docs, index)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return without_ids(docs, near_duplicates.near_duplicate_classes(docs).where(~F.col("kept")), "doc_id")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the remaining documents with their place in training sequences."""
    pieces = packing.token_pieces(docs, tokenizer_file(BYTE_BPE))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("language identification", known_languages),
    ("quality rules", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", no_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
