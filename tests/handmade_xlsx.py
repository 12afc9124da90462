"""Build workbooks from hand-written XML to test the reader independently of the writer."""

import io
import zipfile
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Style 1 is a built-in date, 2 a custom date, 3 a date and time; 4 and 5 are numbers.
STYLES_XML = f"""<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
<numFmt numFmtId="165" formatCode="[Red]0.00\\ &quot;days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="22"/>
<xf numFmtId="4"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


def workbook_from_xml(rows_xml, shared_strings_xml="", from_1904=False):
    """Build a workbook with `rows_xml` in its first listed sheet, which is not `sheet1.xml`."""

    def render_relationships(*entries):
        elements = "".join(
            f'<Relationship Id="rId{index}" Type="{RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
            for index, (kind, target) in enumerate(entries, start=1)
        )
        return f'<Relationships xmlns="{PACKAGE_NS}">{elements}</Relationships>'

    def render_sheet(rows):
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'

    date_system_xml = '<workbookPr date1904="1"/>' if from_1904 else ""
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{date_system_xml}<sheets>'
            '<sheet name="Data" r:id="rId2"/><sheet name="About" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "worksheets/sheet2.xml"),
            ("styles", "/xl/styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/styles.xml": STYLES_XML,
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        "xl/worksheets/sheet1.xml": render_sheet(_rows_xml([["Not for loading"]])),
        "xl/worksheets/sheet2.xml": render_sheet(rows_xml),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_workbook(*rows):
    """Build a workbook with up to 26 columns of inline strings, omitting cells that are None."""
    return workbook_from_xml(_rows_xml(rows))


def _rows_xml(rows):
    def render_cell(row_no, index, text):
        cell_ref = f"{chr(ord('A') + index)}{row_no}"
        return f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'

    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            render_cell(row_no, index, text)
            for index, text in enumerate(row)
            if text is not None
        )
        + "</row>"
        for row_no, row in enumerate(rows, start=1)
    )
