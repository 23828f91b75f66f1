"""The corpus operators applied to the tables of a folder.

Each query takes ``(spark, folder)``; the folder holds ``documents`` (doc_id,
text, lang, source) and ``pages`` (page_id, url, html) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm import digest_index, host_quality, language_id, manifest, near_duplicates, packing
from rosterflow.llm import page_text, personal_data, phrases, token_counts, url_verdicts, warc, word_bpe
from rosterflow.llm.pretokens import tokenizer_file
from rosterflow.workspace import fresh_dir

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """The web pages table."""
    return spark.read.parquet(f"{folder}/pages.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    return token_counts.token_counts(documents(spark, folder), tokenizer_file(BYTE_BPE))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their place in sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(documents(spark, folder), tokenizer_file(BYTE_BPE))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = word_bpe.encode_documents(documents(spark, folder), tokenizer_file(WORD_BPE))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


# Reference SQL for exact_duplicates.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the equal document that stays and the size of their group."""
    with digest_index.DigestIndex(spark, fresh_dir(spark, "digest-index")) as index:
        found = digest_index.exact_duplicates(documents(spark, folder), index)
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, chosen by id, is never trained on."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score",
                        "rejected")


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near-duplicates of every document, and whether it is the one that stays."""
    return near_duplicates.near_duplicate_classes(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and the verdict of the rules and of its source."""
    return host_quality.judge(documents(spark, folder))


# (action, host with all its subdomains, start of the path)
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page, by the longest rule that fits, else by its host's links."""
    return url_verdicts.judge_urls(pages(spark, folder), URL_RULES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it comes back from the web archives it was written to."""
    path = fresh_dir(spark, "archives")
    warc.write_archive(pages(spark, folder), path)
    return warc.captured_pages(warc.read_records(spark, path))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, without what surrounds it."""
    return page_text.main_texts(pages(spark, folder))


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the personal data that stands in every document as it is, and the places of all, also in disguise."""
    found = personal_data.find_personal_data(documents(spark, folder))
    return found.select("doc_id", *(f"n_{kind}" for kind in personal_data.KINDS),
                        F.sha2("plain", 256).alias("base_sha256"), "spans")


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in a Merkle manifest; a seventh of them, chosen by id, claims a wrong length and fails."""
    docs = documents(spark, folder)
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0

    def leaf(n_chars: Column) -> Column:
        return manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    n_chars = F.col("n_chars")
    claimed = F.when(tampered, leaf(n_chars + 1)).otherwise(leaf(n_chars))
    proved = manifest.proved_rows(docs, F.col("doc_id"), F.col("lang"), leaf(n_chars), claimed)
    return proved.select(F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
                         F.col("proof").alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language: words that occur together more often than their parts suggest."""
    return phrases.collocations(documents(spark, folder))
