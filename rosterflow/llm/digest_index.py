"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  A batch of
documents is reduced to one row per distinct text, sort-merge anti-joined
with the index, and what is new is appended; the index itself is never
shuffled.  An entry names the document that stays, so running a batch again
after a failure gives the same result.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.staging import attach_groups, staged, text_of, without_ids


class DigestIndex:
    """The digests seen so far, kept in the folder ``path``.

    A new index gets ``buckets`` buckets, by default as many as the session
    has shuffle partitions.  The number is stored, since an existing index can
    only be read with it.  As a context manager, the index leaves the
    session's catalog at the end; its files stay.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.buckets = self._stored_buckets(f"{path}/settings", buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}/entries'")

    def _stored_buckets(self, settings: str, new: int) -> int:
        try:
            return self.spark.read.schema("buckets int").parquet(settings).first()["buckets"]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
        self.spark.range(1).select(F.lit(new).alias("buckets")).write.parquet(settings)
        return new

    def __enter__(self) -> DigestIndex:
        return self

    def __exit__(self, *error: object) -> None:
        self.spark.sql(f"DROP TABLE {self.table}")

    def entries(self) -> DataFrame:
        """Current entries: ``digest`` and ``keep_id``."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def add(self, groups: DataFrame) -> None:
        """Append the groups (``digest``, ``keep_id``) that the index does not hold yet."""
        new = groups.select("digest", "keep_id").hint("merge").join(self.entries(), "digest", "left_anti")
        new.repartition(self.buckets, "digest").write.insertInto(self.table)


def exact_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The verdict on every row of ``docs``: the id column, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    Texts are equal if their bytes are; NULL counts as the empty text.  Of
    equal texts new to the index the row with the largest id stays; for a
    known text, the row it was first kept for.  ``group_size`` counts the
    batch's rows with the text.  Of rows that repeat the id as well, one is
    kept.  A NULL id is smaller than any other.
    """
    digests = staged(docs.select(
        F.col(id_col).cast("bigint").alias("id"), F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2(text_of(text_col), 256)).alias("digest")), "digests")
    groups = staged(digests.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("last"),
                                                  F.count("*").alias("group_size"))
                    .select("digest", F.col("last.id").alias("keep_id"), F.col("last.row").alias("keep_row"),
                            "group_size"), "digest-groups")
    index.add(groups)
    known = groups.drop("keep_id").hint("merge").join(index.entries(), "digest")
    decided = attach_groups(digests, staged(known, "digest-verdicts"), "digest", "group_size")
    # the row number tells repeats of the kept row apart; a known text's row may come from an earlier batch
    kept = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("row") == F.col("keep_row"))
    return decided.select(F.col("id").alias(id_col), "keep_id", "group_size", kept.alias("kept"), "digest")


def distinct_documents(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns; rows without an id stay."""
    verdicts = staged(exact_duplicates(docs, index, id_col, text_col), "verdicts")
    by_id = staged(verdicts.groupBy(id_col).agg(F.count("*").alias("rows"), F.count_if("kept").alias("kept_rows")),
                   "verdicts-by-id")
    once = without_ids(docs, by_id.where("rows > 1 OR kept_rows = 0"), id_col)
    # where an id repeats, the text decides which of its rows stay
    repeated = verdicts.where("kept").join(by_id.where("rows > 1"), id_col, "left_semi").select(id_col, "digest")
    same_row = (docs[id_col] == repeated[id_col]) & (F.unhex(F.sha2(F.coalesce(docs[text_col], F.lit("")), 256)) == repeated["digest"])
    return once.unionByName(docs.join(repeated, same_row, "left_semi").dropDuplicates([id_col, text_col]))
