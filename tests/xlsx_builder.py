"""Build small .xlsx files for tests, with the XML written out by hand.

The parts follow ECMA-376 directly rather than any writer library, so the
decoder is checked against the format, not against a sibling writer.  Sheet
parts are numbered in reverse of the workbook's sheet order, as some writers
do, so a decoder that trusts part names picks the wrong sheet.
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape as _escape


def escape(text: str) -> str:
    """XML-escape text; a carriage return becomes a character reference, so parsing keeps it."""
    return _escape(text).replace("\r", "&#13;")

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
NSR = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
# cellXfs: 0 general, 1 date (numFmt 14), 2 date-time (numFmt 22), 3 custom date, 4 custom number
STYLES = (f'<?xml version="1.0" encoding="UTF-8"?><styleSheet {NS}>'
          '<numFmts count="2"><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>'
          '<numFmt numFmtId="165" formatCode="&quot;day&quot; 0.00"/></numFmts>'
          '<cellXfs count="5"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="22"/>'
          '<xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>')


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref: str, spec, shared: list[str]) -> str:
    if spec is None:
        return ""
    if isinstance(spec, bool):
        return f'<c r="{ref}" t="b"><v>{int(spec)}</v></c>'
    if isinstance(spec, (int, float)):
        return f'<c r="{ref}"><v>{spec}</v></c>'
    if isinstance(spec, str):
        shared.append(spec)
        return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
    kind = spec[0]
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(spec[1])}</t></is></c>'
    if kind == "rich":
        runs = "".join(f'<r><rPr><b/></rPr><t xml:space="preserve">{escape(t)}</t></r>' for t in spec[1])
        return f'<c r="{ref}" t="inlineStr"><is>{runs}<rPh sb="0" eb="1"><t>ignored</t></rPh></is></c>'
    if kind == "num_text":
        return f'<c r="{ref}"><v>{spec[1]}</v></c>'
    if kind == "err":
        return f'<c r="{ref}" t="e"><v>{spec[1]}</v></c>'
    if kind == "formula":
        return f'<c r="{ref}"><f>{escape(spec[1])}</f><v>{spec[2]}</v></c>'
    if kind == "fstr":
        return f'<c r="{ref}" t="str"><f>{escape(spec[1])}</f><v>{escape(spec[2])}</v></c>'
    if kind == "date":
        return f'<c r="{ref}" s="{spec[2]}"><v>{spec[1]}</v></c>'
    if kind == "iso_date":
        return f'<c r="{ref}" t="d"><v>{spec[1]}</v></c>'
    if kind == "empty_styled":
        return f'<c r="{ref}" s="1"/>'
    raise ValueError(kind)


STRICT_MAIN = "http://purl.oclc.org/ooxml/spreadsheetml/main"
STRICT_REL = "http://purl.oclc.org/ooxml/officeDocument/relationships"


def make_xlsx(sheets: list[tuple[str, list[list]]], date1904: bool = False, strict: bool = False) -> bytes:
    """A workbook with the given sheets; each row is a list of cell specs (``None`` = omitted).

    ``strict`` writes the namespaces of the strict variant of the format.
    """
    if strict:
        transitional = make_xlsx(sheets, date1904)
        src = zipfile.ZipFile(io.BytesIO(transitional))
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
            for name in src.namelist():
                text = src.read(name).decode()
                text = text.replace("http://schemas.openxmlformats.org/spreadsheetml/2006/main", STRICT_MAIN)
                text = text.replace(REL, STRICT_REL)
                z.writestr(name, text)
        return buf.getvalue()
    shared: list[str] = []
    parts = {}
    n = len(sheets)
    for pos, (name, rows) in enumerate(sheets):
        xml_rows = []
        for r, row in enumerate(rows, start=1):
            if row is None:
                continue
            cells = "".join(_cell(f"{_col(c)}{r}", spec, shared) for c, spec in enumerate(row))
            xml_rows.append(f'<row r="{r}">{cells}</row>')
        parts[f"xl/worksheets/sheet{n - pos}.xml"] = (
            f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData>{"".join(xml_rows)}'
            '</sheetData></worksheet>')
    sheet_list = "".join(f'<sheet name="{escape(name)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                         for i, (name, _) in enumerate(sheets))
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    workbook = (f'<?xml version="1.0" encoding="UTF-8"?><workbook {NS} {NSR}>{pr}'
                f"<sheets>{sheet_list}</sheets></workbook>")
    rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{n - i}.xml"/>'
                   for i in range(n))
    rels += (f'<Relationship Id="rId{n + 1}" Type="{REL}/styles" Target="styles.xml"/>'
             f'<Relationship Id="rId{n + 2}" Type="{REL}/sharedStrings" Target="/xl/sharedStrings.xml"/>')
    sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/'
                   'package/2006/content-types"/>')
        z.writestr("_rels/.rels", '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/'
                   f'package/2006/relationships"><Relationship Id="rId1" Type="{REL}/officeDocument" '
                   'Target="xl/workbook.xml"/></Relationships>')
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", '<?xml version="1.0"?><Relationships xmlns="http://schemas.'
                   f'openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/styles.xml", STYLES)
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst {NS}>{sst}</sst>')
        for name, xml in parts.items():
            z.writestr(name, xml)
    return buf.getvalue()
