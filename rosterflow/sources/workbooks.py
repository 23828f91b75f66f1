"""Folders of roster workbooks as Spark tables.

A folder listing (``binaryFile``: one row per file with ``path`` and
``content``) is unzipped inside executor tasks with ``mapInArrow`` into the
XML of each sheet row.  Spark does the rest: ``from_xml`` reads the cells, and
cell values, row counts, header checks, rejection lists, typing and the
report are ordinary DataFrame work.

Cell text rules:

* shared, inline and rich-text strings give their text as stored (rich runs
  joined, phonetic runs left out, no trimming);
* booleans give ``'true'`` / ``'false'``; formulas give their cached value;
* numbers give their stored text, except date-styled numbers, which become
  ``YYYY-MM-DD HH:MM:SS`` in the workbook's date system (1900 or 1904),
  rounded to the nearest second;
* error cells, omitted cells, zero-length text and references to a shared
  string that the workbook lacks give NULL.

Scale notes:

* a workbook is a zip and cannot be split, so parallelism is per file; the
  listing is spread over partitions by total byte size before unzipping, so
  one task never holds more than about ``target_bytes`` of workbooks;
* rows come with the strings and formats that they refer to, so no join or
  shuffle is needed to read their cells;
* the sheet choice is a parameter of the unzip step, since Catalyst cannot
  push filters into it;
* typed scans unzip once and store the cell rows in the shared folder, so
  header checks, type inference and conversion read those, not the files.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.typing import apply_types, decide_types
from rosterflow.operators.layout import task_slots
from rosterflow.sources import xlsx
from rosterflow.workspace import stored

# Header row every Import sheet must carry (trimmed, lower-cased), in order.
IMPORT_HEADER = ("id", "first_name", "second_name", "floor", "start_date", "active", "badge", "rating")
# Column types of an Import sheet, for readers that fix types in advance.
IMPORT_TYPES = {
    "id": "bigint", "first_name": "string", "second_name": "string", "floor": "bigint",
    "start_date": "timestamp", "active": "string", "badge": "string", "rating": "double",
}
XML_ROWS = "path string, length bigint, sheet_position int, sheet_name string, date1904 boolean, " \
           "row_number bigint, xml string, reason string"
TEXT_ITEM = "struct<t: string, r: array<struct<t: string>>>"
ROW_XML = (f"c array<struct<_r: string, _t: string, v: string, `is`: {TEXT_ITEM}, si: {TEXT_ITEM}, "
           "numFmt: struct<_numFmtId: int, _formatCode: string>>>")
# Built-in number formats that show dates or times (ECMA-376 Part 1, 18.8.30).
DATE_FORMATS = [*range(14, 23), *range(27, 37), 45, 46, 47, *range(50, 59)]
# Column type for cells of one stored kind: number, date-styled number, boolean, text.
KIND_TYPES = {"n": "double", "d": "timestamp", "b": "boolean", "s": "string"}
DEFAULT_TARGET_BYTES = 64 * 1024 * 1024

# ship the task-side unzip step with the closures, so executors need no install
cloudpickle.register_pickle_by_value(xlsx)


class RejectedWorkbook(ValueError):
    """Raised by a strict scan on the first file it cannot import."""


def list_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xls*",
                   recursive: bool = True) -> DataFrame:
    """List a landing folder: ``path, modification_time, length, content``."""
    df = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
          .option("recursiveFileLookup", str(recursive).lower()).load(folder))
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def balance_files(files: DataFrame, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Spread files over partitions of about ``target_bytes`` each.

    Only the ``length`` column is aggregated to size the layout (one number
    reaches the driver).  Files are dealt by a hash of the path, over at
    least one partition per task slot.  Reading a workbook takes far longer
    than moving it.
    """
    total = files.agg(F.sum("length")).first()[0] or 0
    needed = max(math.ceil(total / target_bytes), task_slots(files.sparkSession))
    return files.select("path", "length", "content").repartition(needed, "path")


def sheet_rows_xml(files: DataFrame, sheet: str | None = "Import", every_sheet: bool = False,
                   only_first_row: bool = False) -> DataFrame:
    """The XML of the rows of one sheet (``None``: the first) or of every sheet of each file (see ``XML_ROWS``).

    Each sheet starts with its row 1, whose XML is NULL if it has none.  A file without such rows gives one row with
    the ``reason``: ``legacy_xls``, ``corrupt`` or ``no_import_sheet``.
    """
    import pyarrow as pa

    kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_()}
    fields = [(name, kinds[kind]) for name, kind in (field.split() for field in XML_ROWS.split(","))]

    def unzip(batches):
        return xlsx.row_batches(batches, fields, sheet, every_sheet, only_first_row)

    return balance_files(files).mapInArrow(unzip, XML_ROWS)


def _holds_cell() -> Column:
    """Whether the row's XML has at least one cell."""
    return F.col("xml").rlike(r"<(\w+:)?c[\s/>]")


def _string_text(item: Column) -> Column:
    """Text of a string item: plain, or rich runs joined."""
    return F.concat_ws("", item["t"], F.transform(item["r"], lambda run: run["t"]))


def serial_to_timestamp(days: Column, date1904: Column) -> Column:
    """Spreadsheet serial date (text) as ``YYYY-MM-DD HH:MM:SS``, nearest second; NULL beyond the years 1 to 9999."""
    number = days.try_cast("decimal(30,20)")
    # the 1900 system counts a 29 February 1900 that never existed
    base = (F.when(date1904, F.expr("TIMESTAMP_NTZ'1904-01-01'")).when(number < 60, F.expr("TIMESTAMP_NTZ'1899-12-31'"))
            .otherwise(F.expr("TIMESTAMP_NTZ'1899-12-30'")))
    seconds = F.round(number * 86400).cast("bigint")
    moment = base + F.make_dt_interval(F.floor(seconds / 86400).cast("int"), F.lit(0), F.lit(0),
                                       F.pmod(seconds, F.lit(86400)).cast("decimal(18,6)"))
    text = F.when(F.abs(number) < 3_000_000, moment).cast("string")
    return F.when(text.rlike("^[0-9]{4}-") & (text >= "0001"), text)


def iso_to_timestamp(text: Column) -> Column:
    """ISO 8601 date text as ``YYYY-MM-DD HH:MM:SS``, nearest second, in its own wall-clock time; else NULL."""
    moment = F.when(text.rlike(r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"), text).try_cast("timestamp_ntz")
    return F.substring((moment + F.expr("INTERVAL '0.5' SECOND")).cast("string"), 1, 19)


def _shows_date(number_format: Column) -> Column:
    """Whether a number format shows a date or time; quoted, bracketed and escaped parts of its code do not count."""
    code = F.lower(F.regexp_replace(number_format["_formatCode"], r'"[^"]*"|\[[^\]]*\]|\\.', ""))
    return F.coalesce(F.when(number_format["_formatCode"] == "", number_format["_numFmtId"].isin(DATE_FORMATS))
                      .otherwise(code.rlike("[ymdhs]") & ~code.contains("general")), F.lit(False))


def _cell_value(cell: Column, date1904: Column) -> Column:
    """Text of a cell and its stored kind (see ``KIND_TYPES``); a formula cell has the kind of its cached value."""
    def value(text, kind):
        return F.struct(text.alias("text"), F.lit(kind).alias("kind"))

    kind, stored_text = F.coalesce(cell["_t"], F.lit("n")), cell["v"]
    iso = iso_to_timestamp(stored_text)
    return (F.when(kind == "s", value(_string_text(cell["si"]), "s"))
            .when(kind == "inlineStr", value(_string_text(cell["is"]), "s"))
            .when(F.coalesce(stored_text, F.lit("")) == "", F.lit(None))
            .when(kind == "b", value(F.trim(stored_text).isin("1", "true").cast("string"), "b"))
            .when(kind == "e", F.lit(None))
            .when((kind == "d") & iso.isNotNull(), value(iso, "d"))
            .when(kind.isin("str", "d"), value(stored_text, "s"))
            .when(_shows_date(cell["numFmt"]), value(serial_to_timestamp(stored_text, date1904), "d"))
            .otherwise(value(stored_text, "n")))


def _cells_in_place(cells: Column, date1904: Column) -> Column:
    """Cell values from column A to the row's last cell, NULL where a cell is omitted."""
    def column_of(reference):
        # letters as digits of base 26; '@' stands before 'A' and counts as nothing
        letters = F.lpad(F.upper(F.translate(reference, "0123456789", "")), 3, "@")
        return sum((F.ascii(F.substring(letters, i + 1, 1)) - 64) * 26 ** (2 - i) for i in range(3))

    nothing = F.lit(None).cast("struct<text: string, kind: string>")

    def append(row, cell):
        omitted = F.greatest(F.coalesce(column_of(cell["_r"]), F.lit(0)) - 1 - F.size(row), F.lit(0))
        return F.concat(row, F.array_repeat(nothing, omitted), F.array(_cell_value(cell, date1904)))

    row = F.aggregate(cells, F.array().cast("array<struct<text: string, kind: string>>"), append)
    return F.transform(row, lambda cell: F.when(cell["text"] != "", cell))


def decode_sheet(files: DataFrame, sheet: str | None = "Import", with_rows: bool = True) -> DataFrame:
    """One sheet of every file as ``path, length, row_number, cells, kinds, is_header, reason``.

    An unreadable file gives one row with its ``reason`` (see
    ``sheet_rows_xml``); a readable one gives its row 1 (``is_header``) and,
    ``with_rows``, each later row that holds a cell.  ``cells`` has the text
    of each cell from column A on, ``kinds`` its stored kind.
    """
    xml = sheet_rows_xml(files, sheet, only_first_row=not with_rows)
    parsed = F.from_xml("xml", ROW_XML, {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false"})
    is_header = F.coalesce(F.col("row_number") == 1, F.lit(False))
    # told from the source text, so that the filter does not read the cells a second time
    wanted = xml.where(is_header | F.col("reason").isNotNull() | _holds_cell())
    found = wanted.select("path", "length", "row_number", "reason", "date1904", parsed["c"].alias("c")).select(
        "path", "length", "row_number", "reason",
        _cells_in_place(F.coalesce("c", F.array()), F.col("date1904")).alias("found"))
    return found.select("path", "length", "row_number", F.col("found.text").alias("cells"),
                        F.col("found.kind").alias("kinds"), is_header.alias("is_header"), "reason")


def normal_header(cells: Column) -> Column:
    """Header cells trimmed and lower-cased, with missing cells as ``''``."""
    return F.transform(cells, lambda c: F.lower(F.regexp_replace(F.coalesce(c, F.lit("")), r"(?U)^\s+|\s+$", "")))


def check_headers(decoded: DataFrame, expected_header: Sequence[str] | None) -> DataFrame:
    """``decoded`` with the reason ``header_mismatch`` on the header rows that are not as expected."""
    if expected_header is None:
        return decoded
    expected = F.array(*[F.lit(name) for name in expected_header])
    differs = F.col("is_header") & (normal_header(F.col("cells")) != expected)
    return decoded.withColumn("reason", F.when(differs, F.lit("header_mismatch")).otherwise(F.col("reason")))


def accepted_rows(checked: DataFrame) -> DataFrame:
    """Rows of the files that no row rejects.

    Only the paths of rejected files are joined, and Spark broadcasts them only if they are few.
    """
    refused = checked.where(F.col("reason").isNotNull()).select("path")
    return checked.join(refused, "path", "left_anti")


def sheet_inventory(files: DataFrame) -> DataFrame:
    """Every sheet of every readable workbook: position, stored name, non-empty rows.

    ``sheet_position`` is 1-based in the workbook's own sheet order (not the
    order of the sheet parts in the zip); ``row_count`` counts rows holding
    at least one cell, the header included.  Unreadable files are left out.
    """
    return (sheet_rows_xml(files, every_sheet=True).where(F.col("reason").isNull())
            .groupBy("path", "sheet_position", "sheet_name").agg(F.count_if(_holds_cell()).alias("row_count")))


def header_audit(files: DataFrame, sheet: str = "Import",
                 expected_header: Sequence[str] = IMPORT_HEADER) -> DataFrame:
    """Row-1 header of the sheet in each readable file that has it, and whether it matches."""
    decoded = check_headers(decode_sheet(files, sheet, with_rows=False), expected_header)
    return decoded.where(F.col("is_header")).select(
        "path", F.col("cells").alias("header"), F.col("reason").isNull().alias("matches"))


def quarantine(files: DataFrame, sheet: str | None = "Import",
               expected_header: Sequence[str] | None = IMPORT_HEADER, decoded: DataFrame | None = None) -> DataFrame:
    """Files the sheet import rejects: ``path, length, reason``.

    The first reason that applies wins: ``legacy_xls``, ``corrupt``,
    ``no_import_sheet``, ``header_mismatch``.  Header-only files are
    accepted and do not appear.
    """
    if decoded is None:
        decoded = decode_sheet(files, sheet, with_rows=False)
    # the decoded rows carry each file's length, so the listing is not read again
    return check_headers(decoded, expected_header).where(F.col("reason").isNotNull()).select("path", "length", "reason")


def cells_to_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """``path, row_number`` and one column per name from the decoded cell arrays."""
    # F.get returns NULL past the end of a short row instead of failing
    return rows.select("path", "row_number",
                       *[F.get(F.col("cells"), i).alias(n) for i, n in enumerate(names)])


@dataclass
class SheetScan:
    """Result of a workbook scan: typed rows and the rejected files."""

    rows: DataFrame
    rejected: DataFrame
    types: dict[str, str]


def _header_names(decoded: DataFrame) -> list[str]:
    """Column names from the header rows of accepted files, which must all agree.

    Headers are compared trimmed and lower-cased; blank names become
    ``_c<i>`` and repeated names get their position appended.  At most two
    distinct headers reach the driver.
    """
    headers = (decoded.where(F.col("is_header") & F.col("reason").isNull())
               .select(normal_header(F.col("cells")).alias("h")).distinct().limit(2).collect())
    if len(headers) > 1:
        raise RejectedWorkbook(f"workbooks disagree on the header: {headers[0]['h']} and {headers[1]['h']}")
    raw = headers[0]["h"] if headers else []
    names: list[str] = []
    for i, name in enumerate(raw):
        name = name or f"_c{i}"
        names.append(f"{name}{i}" if name in names else name)
    return names


def scan_excel(files: DataFrame, sheet: str | None = "Import", header: bool = True,
               expected_header: Sequence[str] | None = IMPORT_HEADER,
               types: dict[str, str] | None = None, strict: bool = False,
               checkpoint: bool = True) -> SheetScan:
    """Read one sheet of every workbook into one typed table.

    ``sheet`` names the sheet (exact match); ``None`` takes each workbook's
    first sheet.  With ``header`` the first row names the columns: files
    whose header differs from ``expected_header`` (trimmed, lower-cased) are
    rejected, and without an expected header all accepted files must agree.
    Without ``header`` every row is data and columns are ``_c0, _c1, ...``.
    Zero-length cells become NULL, then each column takes the first of
    boolean, bigint, double, timestamp that all its values fit, else string;
    ``types`` fixes the types of some or all columns in advance (a value
    that does not fit its fixed type becomes NULL), and only the others are
    inferred.  Output: ``path, row_number`` and the sheet's columns.
    ``strict`` fails the read on the first rejected file instead of listing
    it.

    The decoded cell rows are stored as Parquet in the shared folder, because naming, inference and conversion all read
    them.
    """
    expected = list(expected_header) if (header and expected_header is not None) else None
    decoded = decode_sheet(files, sheet).drop("kinds")
    if checkpoint:
        decoded = stored(decoded, "sheets")
    rejected = quarantine(files, sheet, expected, decoded=decoded)
    if strict:
        first = rejected.orderBy("path").first()
        if first is not None:
            raise RejectedWorkbook(f"{first['path']}: {first['reason']}")
    accepted = accepted_rows(check_headers(decoded, expected))
    if header:
        names = expected if expected is not None else _header_names(decoded)
        rows = accepted.where(~F.col("is_header"))
    else:
        rows = accepted.where(~F.col("is_header") | (F.size(F.col("cells")) > 0))
        width = rows.agg(F.max(F.size(F.col("cells")))).first()[0] or 0
        names = [f"_c{i}" for i in range(width)]
    data = cells_to_columns(rows, names)
    decided = {n: t for n, t in (types or {}).items() if n in names}
    todo = [n for n in names if n not in decided]
    if todo:
        decided.update(decide_types(data, todo))
    return SheetScan(rows=apply_types(data, decided), rejected=rejected,
                     types={n: decided[n] for n in names})


def read_workbooks(spark: SparkSession, folder: str, sheet: str | None = "Import", header: bool = True,
                   expected_header: Sequence[str] | None = IMPORT_HEADER, pattern: str = "*.xls*",
                   **options) -> SheetScan:
    """``scan_excel`` over the workbooks of a folder (see ``list_workbooks``)."""
    return scan_excel(list_workbooks(spark, folder, pattern), sheet=sheet, header=header,
                      expected_header=expected_header, **options)


def scan_excel_cell_types(files: DataFrame, sheet: str = "Import",
                          expected_header: Sequence[str] = IMPORT_HEADER,
                          checkpoint: bool = True) -> SheetScan:
    """Read the named sheet typing columns by stored cell kind, as cell-typed Excel readers do.

    Unlike ``scan_excel``, which types columns by the form of their text,
    this follows what the workbook stores: a column whose cells are all
    numbers is DOUBLE (ids included), all date-styled numbers TIMESTAMP, all
    booleans BOOLEAN, all text STRING.  A column holding more than one kind
    is STRING, with numbers as stored and booleans as ``TRUE`` / ``FALSE``.
    Empty and error cells are NULL and do not count.  Files are accepted or
    rejected exactly as by ``scan_excel``.  Output: ``path, row_number`` and
    the sheet's columns.  Choosing the types takes one aggregate of at most
    four kinds per column.
    """
    names = list(expected_header)
    decoded = decode_sheet(files, sheet)
    if checkpoint:
        decoded = stored(decoded, "sheets")
    rejected = quarantine(files, sheet, names, decoded=decoded)
    data = accepted_rows(check_headers(decoded, names)).where(~F.col("is_header")).select(
        "path", "row_number",
        *[F.get(F.col("cells"), i).alias(n) for i, n in enumerate(names)],
        *[F.get(F.col("kinds"), i).alias(f"_kind{i}") for i in range(len(names))])
    seen = data.agg(*[F.collect_set(f"_kind{i}").alias(f"k{i}") for i in range(len(names))]).first()
    types = {}
    for i, n in enumerate(names):
        kinds = set(seen[f"k{i}"] or [])
        types[n] = KIND_TYPES[kinds.pop()] if len(kinds) == 1 else "string"
    out = []
    for i, n in enumerate(names):
        text, kind = F.col(f"`{n}`"), F.col(f"_kind{i}")
        t = types[n]
        if t == "double":
            out.append(text.try_cast("double").alias(n))
        elif t == "timestamp":
            out.append(text.try_cast("timestamp_ntz").alias(n))
        elif t == "boolean":
            out.append((text == F.lit("true")).alias(n))
        else:
            out.append(F.when(kind == F.lit("b"), F.upper(text)).otherwise(text).alias(n))
    return SheetScan(rows=data.select("path", "row_number", *out), rejected=rejected, types=types)
