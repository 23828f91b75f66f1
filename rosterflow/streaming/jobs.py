"""Incremental jobs on Structured Streaming, exactly once across restarts.

Both jobs read a file stream (new files in a landing folder, oldest
modification time first), keep their progress in a checkpoint folder and
write with sinks that make a replayed micro-batch harmless, so a job that is
stopped and started again resumes where it was without losing or repeating
rows.  They run with the ``availableNow`` trigger by default: process what
has landed, then stop, which suits scheduled runs; pass another trigger for
a continuously running query.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.typing import apply_types
from rosterflow.operators.report import employee_report
from rosterflow.sinks.csv import LOSSLESS_WRITE, read_csv
from rosterflow.sources.workbooks import (IMPORT_HEADER, IMPORT_TYPES, accepted_rows, cells_to_columns, check_headers,
                                          decode_sheet, quarantine)

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def single_file_glob(path: str) -> str:
    """A glob matching exactly the file ``path``.

    File stream sources watch folders or globs, not single files; a glob
    whose last character is a one-letter class lets one file be streamed.
    """
    return f"{path[:-1]}[{path[-1]}]"


def _run(writer, trigger: dict | None):
    """Start the query; return once what has landed so far is processed.

    With ``availableNow`` (the default) the query then stops by itself.  With a
    processing-time trigger it keeps running (stop it through
    ``spark.streams``).
    """
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if trigger and "processingTime" in trigger:
        query.processAllAvailable()
    else:
        query.awaitTermination()
    return query


def staff_stream_report(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str,
                        steps_per_floor: int = 21, max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Append steps-to-desk report rows for staff export files as they land.

    ``source`` is a folder (or glob) of Parquet staff exports; the schema is
    read from the files already there.  Report rows go to ``output_dir`` as
    CSV with a header and lossless settings.  Spark's file sink commits each
    micro-batch in a log, so a batch replayed after a stop is not written
    twice and readers only see committed files.  Returns the report folder
    read back.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    report = employee_report(reader.parquet(source), steps_per_floor)
    writer = (report.writeStream.format("csv").options(**LOSSLESS_WRITE)
              .option("checkpointLocation", checkpoint_dir).option("path", output_dir).outputMode("append"))
    _run(writer, trigger)
    return read_csv(spark, output_dir, report.schema, lossless=True)


def import_workbook_batch(batch: DataFrame, batch_id: int, rows_dir: str, rejected_dir: str,
                          sheet: str = "Import") -> None:
    """Import one micro-batch of landed workbooks; safe to run again for the same batch.

    Rows and rejections are written to ``batch_id=<n>`` folders with
    overwrite, so a batch replayed after a failure replaces its own output
    instead of adding to it.  Types are fixed in advance (a value that does
    not fit becomes NULL), so batches never disagree on the schema.  The
    decoded cells are kept for the two writes of the batch and released
    after it; lost blocks are recomputed from the batch's files, since
    decoding is deterministic, and nothing accumulates as the stream runs.
    """
    files = batch.select("path", "length", "content")
    decoded = decode_sheet(files, sheet).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = accepted_rows(check_headers(decoded, IMPORT_HEADER))
        data = cells_to_columns(accepted.where(~F.col("is_header")), list(IMPORT_HEADER))
        rows = apply_types(data, IMPORT_TYPES)
        rejected = quarantine(files, sheet, IMPORT_HEADER, decoded=decoded)
        rows.write.mode("overwrite").parquet(f"{rows_dir}/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{rejected_dir}/batch_id={batch_id}")
    finally:
        decoded.unpersist()


def workbook_stream_import(spark: SparkSession, files: DataFrame, rows_dir: str, rejected_dir: str,
                           checkpoint_dir: str, sheet: str = "Import",
                           trigger: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Import landed workbooks continuously into a rows table and a rejection table.

    ``files`` is a streaming DataFrame with ``path``, ``length`` and
    ``content`` (see ``landed_workbooks``).  Returns both tables read back,
    without the batch column.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        import_workbook_batch(batch, batch_id, rows_dir, rejected_dir, sheet)

    writer = files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    _run(writer, trigger)
    return (_read_batches(spark, rows_dir, "path string, row_number bigint, id bigint, first_name string, "
                          "second_name string, floor bigint, start_date timestamp_ntz, active string, "
                          "badge string, rating double"),
            _read_batches(spark, rejected_dir, "path string, length bigint, reason string"))


def _read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    names = spark.createDataFrame([], schema).columns
    try:
        return spark.read.parquet(folder).select(*names)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def landed_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xls*",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of workbook files landing in ``folder``, oldest modification time first."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", pattern).option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def landed_listing(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of a Parquet file listing (``path, modification_time, length, content``)."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)
