"""Unzip .xlsx workbooks (ECMA-376 SpreadsheetML) into one XML source text per sheet row.

This is the only step of the workbook scan that runs in Python.  It reads no
cell values: it cuts the sheet parts into ``<row>`` elements and puts what a
cell refers to by number (its shared string, its number format) inside the
cell, so that every row can be read on its own by Spark's XML functions.

Sheets are streamed.  Memory holds one workbook, its shared strings and a
batch of rows.  Every part is checked to its end before its first row is
given out, so a file damaged half-way gives no rows, only its reason.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.parsers import expat
from xml.sax.saxutils import quoteattr

CHUNK_BYTES = 1 << 15
BATCH_ROWS = 2000
BATCH_CHARS = 1 << 23
OLE_MAGIC = bytes.fromhex("D0CF11E0A1B11AE1")
UNREADABLE = (zipfile.BadZipFile, zlib.error, expat.ExpatError, ElementTree.ParseError, KeyError, ValueError, OSError,
              EOFError, NotImplementedError, RuntimeError)


class ElementCutter:
    """Cuts the source text of every ``tag`` element out of an XML part.

    ``inside(attributes, value)`` gives XML to add at the end of a cell, from the cell's attributes and its ``v`` text.
    """

    def __init__(self, tag: str, inside=None):
        self.tag, self.inside = tag, inside
        self.cut: list[tuple] = []
        self.begin = self.value = None
        self.seen = 0
        self.parser = expat.ParserCreate()
        self.parser.buffer_text = True
        self.parser.StartElementHandler = self._start
        self.parser.EndElementHandler = self._end
        if inside:
            self.parser.CharacterDataHandler = self._text

    def _start(self, name, attributes):
        name, self.seen = name.rpartition(":")[2], self.parser.CurrentByteIndex
        if name == self.tag:
            self.begin, self.attributes, self.added = self.seen, attributes, []
        elif name == "c":
            self.cell, self.cell_begin, self.cell_value = attributes, self.seen, ""
        elif name == "v":
            self.value = ""

    def _text(self, text):
        if self.value is not None:
            self.value += text

    def _end(self, qualified):
        name, at = qualified.rpartition(":")[2], self.parser.CurrentByteIndex
        self.seen = at
        if name == "v":
            self.cell_value, self.value = self.value, None
        elif name == "c" and self.inside and at > self.cell_begin:
            self.added.append((at, self.inside(self.cell, self.cell_value)))
        elif name == self.tag:
            self.cut.append((self.attributes, self.begin, at, qualified, self.added))
            self.begin = None

    def elements(self, part) -> Iterator[tuple[dict, str]]:
        """``(attributes, source text)`` of each element, in order."""
        held, offset, codec = b"", 0, None
        while chunk := part.read(CHUNK_BYTES):
            codec = codec or {b"\xff\xfe": "utf-16-le", b"\xfe\xff": "utf-16-be"}.get(chunk[:2], "utf-8")
            held += chunk
            self.parser.Parse(chunk)
            for attributes, begin, end, name, added in self.cut:
                pieces = []
                for at, extra in added:
                    pieces += [held[begin - offset:at - offset].decode(codec), extra]
                    begin = at
                pieces.append(held[begin - offset:end - offset].decode(codec))
                yield attributes, ("".join(pieces) + f"</{name}>" if any(pieces) else f"<{name}/>")
            self.cut = []
            keep = self.seen if self.begin is None else self.begin
            held, offset = held[keep - offset:], keep


def related_parts(book: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Zip members that a part refers to, by relationship id and by the last word of the relationship's type."""
    folder, name = posixpath.split(part)
    listing = posixpath.join(folder, "_rels", name + ".rels")
    found = {}
    if listing in book.namelist():
        for link in ElementTree.fromstring(book.read(listing)).iterfind("{*}Relationship"):
            # an absolute target replaces the folder when joined
            target = posixpath.normpath(posixpath.join("/", folder, link.get("Target", ""))).lstrip("/")
            found[link.get("Id")] = found[link.get("Type", "").rpartition("/")[2]] = target
    return found


def number_formats(styles: bytes) -> list[str]:
    """One ``numFmt`` element for every cell style of a workbook, empty for the general format."""
    root = ElementTree.fromstring(styles)
    codes = {f.get("numFmtId"): f.get("formatCode", "") for f in root.iterfind("{*}numFmts/{*}numFmt")}
    return ["" if i == "0" else f"<numFmt numFmtId={quoteattr(i)} formatCode={quoteattr(codes.get(i, ''))}/>"
            for i in (style.get("numFmtId", "0") for style in root.iterfind("{*}cellXfs/{*}xf"))]


def sheet_rows(content: bytes, sheet: str | None, every_sheet: bool, only_first_row: bool) -> Iterator[tuple]:
    """``(sheet position, sheet name, 1904 date system, row number, row XML)`` of the chosen sheets.

    Every sheet starts with its row 1, whose XML is ``None`` if the sheet has no such row.
    """
    book = zipfile.ZipFile(io.BytesIO(content))
    members = set(book.namelist())
    main = related_parts(book, "").get("officeDocument", "xl/workbook.xml")
    parts = related_parts(book, main)
    root = ElementTree.fromstring(book.read(main))
    settings = root.find("{*}workbookPr")
    date1904 = settings is not None and settings.get("date1904", "0").lower() in ("1", "true")
    chosen = []
    for position, entry in enumerate(root.iterfind("{*}sheets/{*}sheet"), start=1):
        if every_sheet or sheet in (None, entry.get("name")):
            link = next((value for key, value in entry.items() if key.endswith("}id")), None)
            chosen.append((position, entry.get("name"), parts[link]))
            if not every_sheet:
                break
    for _, _, part in chosen:
        check = expat.ParserCreate()
        check.ParseFile(book.open(part))
    strings, formats = [], []
    if parts.get("sharedStrings") in members:
        strings = [xml for _, xml in ElementCutter("si").elements(book.open(parts["sharedStrings"]))]
    if parts.get("styles") in members:
        formats = number_formats(book.read(parts["styles"]))

    def referred(cell: dict, value: str) -> str:
        """The shared string or number format that a cell names; nothing if the workbook has no such entry."""
        entries, number = (strings, value) if cell.get("t") == "s" else (formats, cell.get("s", ""))
        number = number.strip()
        return entries[int(number)] if number.isdecimal() and int(number) < len(entries) else ""

    for position, name, part in chosen:
        number = 0
        for attributes, xml in ElementCutter("row", referred).elements(book.open(part)):
            stated = attributes.get("r", "")
            previous, number = number, int(stated) if stated.isdecimal() else number + 1
            if previous == 0 and number != 1:
                yield position, name, date1904, 1, None
            if number == 1 or not only_first_row:
                yield position, name, date1904, number, xml
            if only_first_row:
                break
        if number == 0:
            yield position, name, date1904, 1, None


def workbook_rows(path: str, content: bytes, *choice) -> Iterator[tuple]:
    """Rows of ``sheet_rows`` with a last item NULL, or one row that ends in the reason why there are none."""
    reason = "no_import_sheet"
    if path.lower().endswith(".xls") or content[:8] == OLE_MAGIC:
        reason = "legacy_xls"
    else:
        try:
            for row in sheet_rows(content, *choice):
                reason = None
                yield *row, None
        except UNREADABLE:
            reason = "corrupt"
    if reason:
        yield None, None, None, None, None, reason


def row_batches(batches, fields, *choice):
    """Arrow batches of ``path, length`` and the items of ``workbook_rows``, for ``mapInArrow``."""
    import pyarrow as pa

    def packed(rows):
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, (_, kind) in zip(zip(*rows), fields)],
                                          names=[name for name, _ in fields])

    rows, chars = [], 0
    for batch in batches:
        for file in range(batch.num_rows):
            path, length, content = (batch.column(name)[file].as_py() for name in ("path", "length", "content"))
            for row in workbook_rows(path, content, *choice):
                rows.append((path, length, *row))
                chars += len(row[4] or "")
                if len(rows) == BATCH_ROWS or chars > BATCH_CHARS:
                    yield packed(rows)
                    rows, chars = [], 0
    if rows:
        yield packed(rows)
