"""Workbook decoding and the Spark workbook scan, on workbooks built here."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rosterflow.sources import workbooks as wb
from rosterflow.sources import xlsx
from tests.helpers import as_multiset
from tests.xlsx_builder import make_xlsx

HEADER = ["id", "first_name", "second_name", "floor", "start_date", "active", "badge", "rating"]
# made-up roster rows covering each kind of cell
ROWS_A = [
    HEADER,
    [10000000001, "Ann", " Lee ", 3, ("date", "45292.5", 2), True, ("inline", "0012345"), 4.5],
    [1000, ("rich", ["Ma", "ria"]), None, ("formula", "18+0", "18"), ("date", "45292", 1), False,
     "0000001", ("num_text", "4.70")],
    [("inline", "10000000002"), "", "Ng", ("err", "#N/A"), ("date", "38718.25", 3), ("fstr", 'IF(1,"yes")', "yes"),
     "0999999", ("num_text", "1e3")],
    None,
    [10000000003, ("inline", "Zoë"), "李", -2, None, True, "0000002", 3],
]
SUMMARY = [["Roster export"], ["rows", 3]]


def _files(spark, books: dict[str, bytes]):
    rows = [(p, dt.datetime(2026, 1, 1), len(c), bytearray(c)) for p, c in books.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp_ntz, length bigint, content binary")


def _books():
    """A made-up landing folder; the truncated zip and the OLE-signature files are deliberately broken."""
    good = make_xlsx([("Summary", SUMMARY), ("Import", ROWS_A)])
    return {
        "in/a.xlsx": good,
        "in/b.xlsx": make_xlsx([("Import", [HEADER, [5, "x", "y", 1, ("date", "0.5", 2), True, "01", 2]]),
                                ("Summary", SUMMARY)], date1904=True),
        "in/header_only.xlsx": make_xlsx([("Summary", SUMMARY), ("Import", [HEADER])]),
        "in/drift.xlsx": make_xlsx([("Import", [HEADER[:3] + ["notes"] + HEADER[3:], [1] * 9])]),
        "in/case.xlsx": make_xlsx([("Import", [[" ID", "First_Name", " Second_Name", "floor", "start_date",
                                                 "active", "badge", "rating "],
                                                [7, "c", "d", 2, None, None, None, 1]])]),
        "in/staff.xlsx": make_xlsx([("Summary", SUMMARY), ("Staff", ROWS_A)]),
        "in/lower.xlsx": make_xlsx([("import", ROWS_A)]),
        "in/cut.xlsx": good[: len(good) // 2],
        "in/old.xls": bytes.fromhex("D0CF11E0A1B11AE1") + b"\0" * 100,
        "in/renamed.xlsx": bytes.fromhex("D0CF11E0A1B11AE1") + b"\0" * 100,
    }


def _decoded(spark, content, path="p.xlsx", header=HEADER):
    """Header and data rows of one workbook's Import sheet, as (row_number, cells, kinds, reason)."""
    rows = wb.check_headers(wb.decode_sheet(_files(spark, {path: content})), header)
    return [(r.row_number, r.cells, r.kinds, r.reason) for r in rows.orderBy("row_number").collect()]


def _stamps(spark, convert, texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(convert(F.col("t"))).collect()]


def test_cell_text_rules(spark):
    rows = _decoded(spark, _books()["in/a.xlsx"])
    assert [r[0] for r in rows] == [1, 2, 3, 4, 6]
    assert rows[1][1] == ["10000000001", "Ann", " Lee ", "3", "2024-01-01 12:00:00", "true", "0012345", "4.5"]
    assert rows[2][1] == ["1000", "Maria", None, "18", "2024-01-01 00:00:00", "false", "0000001", "4.70"]
    assert rows[3][1] == ["10000000002", None, "Ng", None, "2006-01-01 06:00:00", "yes", "0999999", "1e3"]
    assert rows[4][1] == ["10000000003", "Zoë", "李", "-2", None, "true", "0000002", "3"]


def test_1904_date_system(spark):
    assert _decoded(spark, _books()["in/b.xlsx"])[1][1][4] == "1904-01-01 12:00:00"


def test_serial_rounding_and_1900_leap_bug(spark):
    got = _stamps(spark, lambda t: wb.serial_to_timestamp(t, F.lit(False)),
                  ["1", "61", "45292.0000057870", "45292.0000059"])
    assert got == ["1900-01-01 00:00:00", "1900-03-01 00:00:00", "2024-01-01 00:00:00", "2024-01-01 00:00:01"]


def test_reject_reasons(spark):
    rows = wb.check_headers(wb.decode_sheet(_files(spark, _books()), with_rows=False), HEADER).collect()
    assert len(rows) == len(_books())
    assert {r.path: r.reason for r in rows} == {
        "in/a.xlsx": None, "in/b.xlsx": None, "in/header_only.xlsx": None, "in/drift.xlsx": "header_mismatch",
        "in/case.xlsx": None, "in/staff.xlsx": "no_import_sheet", "in/lower.xlsx": "no_import_sheet",
        "in/cut.xlsx": "corrupt", "in/old.xls": "legacy_xls", "in/renamed.xlsx": "legacy_xls"}


def test_quarantine_and_header_audit(spark):
    files = _files(spark, _books())
    q = {r["path"]: r["reason"] for r in wb.quarantine(files).collect()}
    assert q == {"in/drift.xlsx": "header_mismatch", "in/staff.xlsx": "no_import_sheet",
                 "in/lower.xlsx": "no_import_sheet", "in/cut.xlsx": "corrupt", "in/old.xls": "legacy_xls",
                 "in/renamed.xlsx": "legacy_xls"}
    audit = {r["path"]: (r["header"], r["matches"]) for r in wb.header_audit(files).collect()}
    assert set(audit) == {"in/a.xlsx", "in/b.xlsx", "in/header_only.xlsx", "in/drift.xlsx", "in/case.xlsx"}
    assert audit["in/case.xlsx"] == ([" ID", "First_Name", " Second_Name", "floor", "start_date", "active",
                                      "badge", "rating "], True)
    assert audit["in/drift.xlsx"][1] is False


def test_sheet_inventory(spark):
    inv = wb.sheet_inventory(_files(spark, _books())).collect()
    got = {(r["path"], r["sheet_position"]): (r["sheet_name"], r["row_count"]) for r in inv}
    assert got[("in/a.xlsx", 1)] == ("Summary", 2)
    assert got[("in/a.xlsx", 2)] == ("Import", 5)
    assert got[("in/b.xlsx", 1)] == ("Import", 2)
    assert got[("in/lower.xlsx", 1)] == ("import", 5)
    assert not any(p in ("in/cut.xlsx", "in/old.xls") for p, _ in got)


def test_scan_excel_types_and_rows(spark):
    scan = wb.scan_excel(_files(spark, _books()))
    assert scan.rows.schema.simpleString() == (
        "struct<path:string,row_number:bigint,id:bigint,first_name:string,second_name:string,floor:bigint,"
        "start_date:timestamp_ntz,active:string,badge:string,rating:double>")
    got = {(r["path"], r["row_number"]): r for r in scan.rows.collect()}
    assert sorted(got) == [("in/a.xlsx", 2), ("in/a.xlsx", 3), ("in/a.xlsx", 4), ("in/a.xlsx", 6),
                           ("in/b.xlsx", 2), ("in/case.xlsx", 2)]
    r = got[("in/a.xlsx", 4)]
    assert (r.id, r.first_name, r.floor, r.active, r.rating) == (10000000002, None, None, "yes", 1000.0)
    assert got[("in/a.xlsx", 2)].start_date == dt.datetime(2024, 1, 1, 12, 0, 0)
    assert scan.rejected.count() == 6


def test_strict_scan_fails_on_first_rejected_file(spark):
    with pytest.raises(wb.RejectedWorkbook, match="cut.xlsx: corrupt"):
        wb.scan_excel(_files(spark, _books()), strict=True)


def test_scan_with_fixed_types_nulls_misfits(spark):
    books = {"x.xlsx": make_xlsx([("Import", [HEADER, ["abc", "a", "b", 2.5, "2024", True, 7, "n/a"]])])}
    scan = wb.scan_excel(_files(spark, books), types=wb.IMPORT_TYPES)
    r = scan.rows.first()
    assert (r.id, r.floor, r.start_date, r.rating, r.active, r.badge) == (None, None, None, None, "true", "7")


def test_staged_supplier_rows_come_back(spark):
    # a table staged as several workbooks with a decoy first sheet reads back whole
    header = ["key", "name", "nation", "balance"]
    rows = [[i, f"Supplier#{i:09d}", i % 25, round(i * 1.5 - 40, 2)] for i in range(1, 31)]
    books = {f"s/{k}.xlsx": make_xlsx([("Summary", SUMMARY), ("Import", [header] + rows[k::3])])
             for k in range(3)}
    scan = wb.scan_excel(_files(spark, books), expected_header=header)
    got = scan.rows.select("key", "name", "nation", "balance").collect()
    assert as_multiset(got) == as_multiset([tuple(r) for r in rows])
    assert scan.types == {"key": "bigint", "name": "string", "nation": "bigint", "balance": "double"}


def test_scan_by_cell_kind(spark):
    books = {k: v for k, v in _books().items() if k in ("in/a.xlsx", "in/b.xlsx", "in/cut.xlsx")}
    scan = wb.scan_excel_cell_types(_files(spark, books))
    assert scan.types == {"id": "string", "first_name": "string", "second_name": "string", "floor": "double",
                          "start_date": "timestamp", "active": "string", "badge": "string", "rating": "double"}
    got = {(r.path, r.row_number): r for r in scan.rows.collect()}
    r = got[("in/a.xlsx", 2)]
    assert (r.id, r.floor, r.active, r.rating) == ("10000000001", 3.0, "TRUE", 4.5)
    assert got[("in/a.xlsx", 4)].active == "yes" and got[("in/b.xlsx", 2)].rating == 2.0
    assert scan.rejected.count() == 1


def test_scan_by_cell_kind_keeps_single_kinds(spark):
    books = {"x.xlsx": make_xlsx([("Import", [HEADER, [1, "a", "b", 2, ("date", "45292", 1), True, "07", 1.5],
                                              [2, "c", "d", 3, ("date", "45293", 1), False, "08", 2]])])}
    scan = wb.scan_excel_cell_types(_files(spark, books))
    assert scan.rows.schema.simpleString() == (
        "struct<path:string,row_number:bigint,id:double,first_name:string,second_name:string,floor:double,"
        "start_date:timestamp_ntz,active:boolean,badge:string,rating:double>")
    assert [r.active for r in scan.rows.orderBy("row_number").collect()] == [True, False]


def test_rows_cut_by_read_boundaries_come_out_whole(monkeypatch):
    content = _books()["in/a.xlsx"]
    whole = list(xlsx.workbook_rows("a.xlsx", content, None, True, False))
    monkeypatch.setattr(xlsx, "CHUNK_BYTES", 7)
    assert list(xlsx.workbook_rows("a.xlsx", content, None, True, False)) == whole and len(whole) == 7


def _damage_member(content: bytes, member: str) -> bytes:
    """Flip bytes inside one compressed member, leaving the zip directory intact (made up for the test)."""
    import io
    import zipfile

    info = zipfile.ZipFile(io.BytesIO(content)).getinfo(member)
    start = info.header_offset + 30 + len(info.filename.encode()) + len(info.extra)
    middle = start + info.compress_size // 2
    broken = bytearray(content)
    for i in range(middle, min(middle + 16, start + info.compress_size)):
        broken[i] ^= 0x5A
    return bytes(broken)


def test_damaged_sheet_data_is_rejected_as_corrupt(spark):
    good = make_xlsx([("Summary", SUMMARY), ("Import", ROWS_A * 40)])
    damaged = _damage_member(good, "xl/worksheets/sheet1.xml")
    assert _decoded(spark, damaged) == [(None, [], [], "corrupt")]
    q = wb.quarantine(_files(spark, {"d.xlsx": damaged, "g.xlsx": good}))
    assert [(r.path, r.reason) for r in q.collect()] == [("d.xlsx", "corrupt")]


def test_first_sheet_and_headers_taken_from_the_files(spark):
    books = {"p.xlsx": make_xlsx([("Data", [["Key", " Name "], [1, "a"], [2, "b"]]), ("Other", SUMMARY)]),
             "q.xlsx": make_xlsx([("Sheet1", [["key", "name"], [3, None]])])}
    scan = wb.scan_excel(_files(spark, books), sheet=None, expected_header=None)
    assert scan.rows.columns == ["path", "row_number", "key", "name"]
    assert as_multiset(scan.rows.select("key", "name").collect()) == as_multiset([(1, "a"), (2, "b"), (3, None)])
    assert scan.rejected.count() == 0


def test_disagreeing_headers_fail_without_an_expected_header(spark):
    books = {"p.xlsx": make_xlsx([("Import", [["a", "b"], [1, 2]])]),
             "q.xlsx": make_xlsx([("Import", [["a", "c"], [1, 2]])])}
    with pytest.raises(wb.RejectedWorkbook, match="disagree"):
        wb.scan_excel(_files(spark, books), expected_header=None)


def test_without_header_every_row_is_data(spark):
    books = {"p.xlsx": make_xlsx([("Import", [["x", 1], ["y", 2, True]])])}
    scan = wb.scan_excel(_files(spark, books), header=False)
    assert scan.rows.columns == ["path", "row_number", "_c0", "_c1", "_c2"]
    assert [tuple(r)[1:] for r in scan.rows.orderBy("row_number").collect()] == [(1, "x", 1, None),
                                                                                  (2, "y", 2, True)]


def test_strict_namespace_workbooks_decode_the_same(spark):
    rows = [HEADER, [1, "a", "b", 2, ("date", "45292.25", 2), True, ("inline", "007"), 1.5]]
    plain = _decoded(spark, make_xlsx([("Summary", SUMMARY), ("Import", rows)]))
    strict = _decoded(spark, make_xlsx([("Summary", SUMMARY), ("Import", rows)], strict=True))
    assert strict == plain and plain[1][1][4] == "2024-01-01 06:00:00"


def test_a_sheet_without_row_one_has_an_empty_header(spark):
    content = make_xlsx([("Import", [None, [1, 2]]), ("Empty", [])])
    assert [r[:2] + r[3:] for r in _decoded(spark, content, header=None)] == [(1, [], None), (2, ["1", "2"], None)]
    assert _decoded(spark, content)[0][3] == "header_mismatch"
    counts = wb.sheet_inventory(_files(spark, {"p.xlsx": content})).orderBy("sheet_position").collect()
    assert [(r.sheet_name, r.row_count) for r in counts] == [("Import", 1), ("Empty", 0)]


def test_read_workbooks_from_a_folder(spark, scratch):
    books = _books()
    os.makedirs(f"{scratch}/landing/sub")
    for i, (name, content) in enumerate(sorted(books.items())):
        folder = f"{scratch}/landing/sub" if i % 2 else f"{scratch}/landing"
        open(f"{folder}/{name.split('/')[-1]}", "wb").write(content)
    open(f"{scratch}/landing/readme.txt", "w").write("not a workbook")
    listing = wb.list_workbooks(spark, f"{scratch}/landing")
    assert listing.columns == ["path", "modification_time", "length", "content"]
    assert listing.count() == len(books)
    scan = wb.read_workbooks(spark, f"{scratch}/landing")
    assert scan.rows.count() == 6
    reasons = sorted(r.reason for r in scan.rejected.collect())
    assert reasons == sorted(["header_mismatch", "no_import_sheet", "no_import_sheet", "corrupt", "legacy_xls",
                              "legacy_xls"])


def test_some_types_fixed_the_rest_inferred(spark):
    books = {"x.xlsx": make_xlsx([("Import", [HEADER, [1, "a", "b", 2, ("date", "45292", 1), True, "07", 1.5]])])}
    scan = wb.scan_excel(_files(spark, books), types={"id": "string", "rating": "string"})
    assert scan.types == {"id": "string", "first_name": "string", "second_name": "string", "floor": "bigint",
                          "start_date": "timestamp", "active": "boolean", "badge": "string", "rating": "string"}
    r = scan.rows.first()
    assert (r.id, r.rating, r.floor, r.active) == ("1", "1.5", 2, True)


def test_iso_date_cells_become_timestamps(spark):
    got = _stamps(spark, wb.iso_to_timestamp, ["2024-01-02T03:04:05.6", "2024-01-02", "2024-01-02T03:04:05Z", "soon"])
    assert got == ["2024-01-02 03:04:06", "2024-01-02 00:00:00", "2024-01-02 03:04:05", None]
    rows = [HEADER, [1, "a", "b", 2, ("iso_date", "2024-05-06T07:08:09"), True, "07", 1.5]]
    out = _decoded(spark, make_xlsx([("Import", rows)]))
    assert out[1][1][4] == "2024-05-06 07:08:09" and out[1][2][4] == "d"


def test_impossible_serial_dates_are_no_dates(spark):
    texts = ["1e30", "-1e9", "NaN", "Infinity", "99999999999", "2958466", "-700000"]
    for date1904 in (False, True):
        assert _stamps(spark, lambda t: wb.serial_to_timestamp(t, F.lit(date1904)), texts) == [None] * len(texts)
