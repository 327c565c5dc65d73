"""Helpers for building minimal .xlsx files in tests."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import date
from string import ascii_uppercase
from xml.sax.saxutils import escape, quoteattr

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Styles 1 and 2 are date formats. Styles 3 and 4 are non-date formats that could be mistaken for them.
_STYLES = r"""<numFmts><numFmt numFmtId="164" formatCode="[$-409]mmm\-yy"/>
    <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/>
    <numFmt numFmtId="166" formatCode="h:mm"/></numFmts>
    <cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/><xf numFmtId="166"/>
    </cellXfs>"""


def _cell_xml(address: str, value: object) -> str:
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    if isinstance(value, date):
        return f'<c r="{address}" s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
    return f'<c r="{address}"><v>{value}</v></c>'


def _row_xml(row_number: int, values: Sequence) -> str:
    cells = (
        _cell_xml(f"{letter}{row_number}", value)
        for letter, value in zip(ascii_uppercase, values)
    )
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def _links(targets: Sequence[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    package_namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{package_namespace}">{relationships}</Relationships>'


def build_workbook(
    sheets: Mapping[str, Sequence | str],
    shared_strings_xml: str = "",
    properties_xml: str = "",
) -> bytes:
    """Return the bytes of an .xlsx file. Each sheet is given as rows of values or as raw row XML."""
    names = map(quoteattr, sheets)
    sheets_xml = "".join(
        f'<sheet name={name} r:id="r{n}"/>' for n, name in enumerate(names)
    )
    targets = [
        ("worksheet", f"/xl/tabs/{len(sheets) - n}.xml") for n in range(len(sheets))
    ]
    parts = {
        "_rels/.rels": _links([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{properties_xml}<sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _links(
            [*targets, ("styles", "styles.xml"), ("sharedStrings", "texts.xml")]
        ),
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}>{_STYLES}</styleSheet>",
        "xl/texts.xml": f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>",
    }
    for (_, target), rows in zip(targets, sheets.values()):
        if not isinstance(rows, str):
            rows = "".join(
                _row_xml(row_number, values)
                for row_number, values in enumerate(rows, start=1)
            )
        parts[target[1:]] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
