"""Build small .xlsx files for the tests."""

from __future__ import annotations

import io
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
# Styles: 0 general, 1 built-in date, 2 custom datetime, 3 number with a literal "days" suffix.
STYLES_XML = f"""<styleSheet {MAIN_XMLNS}><numFmts>
<numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>
<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class RawCell(str):
    """Raw cell XML, inserted verbatim after `<c r="A1"`."""


def _relationships(targets: Sequence[tuple[str, str]]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="id{index}" Type="{RELATIONSHIPS_URI}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return f"<Relationships {PACKAGE_XMLNS}>{relationships_xml}</Relationships>"


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence]], from_1904: bool = False
) -> bytes:
    """Build a workbook with sheet files numbered in reverse tab order, skipping None cells."""
    shared_strings: dict[str, int] = {}
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)

    def render_cell_content(value) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, str):
            return f' t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
        if isinstance(value, bool):
            return f' t="b"><v>{value:d}</v></c>'
        if isinstance(value, datetime):
            return f' s="2"><v>{(value - epoch) / timedelta(days=1)}</v></c>'
        if isinstance(value, date):
            return f' s="1"><v>{(value - epoch.date()).days}</v></c>'
        return f"><v>{value}</v></c>"

    def render_row(row_number: int, values: Sequence) -> str:
        cells = (
            f'<c r="{chr(ord("A") + column)}{row_number}"{render_cell_content(value)}'
            for column, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    sheet_paths = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    parts = {}
    for path, rows in zip(sheet_paths, sheets.values()):
        rows_xml = "".join(
            render_row(row_number, values)
            for row_number, values in enumerate(rows, start=1)
        )
        parts[f"xl/{path}"] = (
            f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="id{n}"/>' for n, name in enumerate(sheets)
    )
    strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    parts |= {
        "_rels/.rels": _relationships([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _relationships(
            [("worksheet", path) for path in sheet_paths]
            + [("styles", "styles.xml"), ("sharedStrings", "/xl/sharedStrings.xml")]
        ),
        "xl/workbook.xml": f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_URI}">'
        f'<workbookPr date1904="{from_1904:d}"/><sheets>{sheets_xml}</sheets></workbook>',
        "xl/styles.xml": STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {MAIN_XMLNS}>{strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def upload(folder: Path, files: Mapping[str, bytes]) -> str:
    """Write files to an upload folder and return its path."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)
