"""Reading workbooks that the test writes itself."""

from __future__ import annotations

import io
import os
import zipfile

import pytest

from coverlens.sources import schemas
from coverlens.sources.xlsx import DAMAGED, workbook_rows, workbooks_ingest

MAIN, LINKS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"', "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(sheets: dict[str, str], shared: str = "") -> bytes:
    """A workbook with the given XML rows per sheet; made up for the tests."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        names = "".join(f'<sheet name="{name}" sheetId="{i}" r:id="r{i}"/>' for i, name in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{LINKS}"><sheets>{names}</sheets></workbook>')
        links = "".join(f'<Relationship Id="r{i}" Target="{"/xl/" if i else ""}worksheets/s{i}.xml"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships>{links}<Relationship Id="t" Target="sharedStrings.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{shared}</sst>")
        for i, rows in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
    return out.getvalue()


ROWS = (
    '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="D2"><v>12.0</v></c><c r="E2"/></row><row r="3"><c r="A3"/></row>'
    '<row r="5"><c r="A5"><v>12.5</v></c><c r="B5" t="b"><v>1</v></c><c r="C5"><f>1+1</f><v>2</v></c><c r="D5" t="str"><f>x</f><v>done</v></c>'
    '<c r="AB5" t="inlineStr"><is><t> </t></is></c></row><row><c><v>1E-7</v></c><c t="e"><v>#N/A</v></c><c><v>1e+21</v></c><c t="s"><v>1</v></c></row>'
)
SHARED = '<si><r><t xml:space="preserve">É </t></r><r><t>a</t></r><rPh sb="0" eb="1"><t>no</t></rPh></si><si><t></t></si>'
WANT = [("One", 2, [None, "É a", None, "12"]), ("One", 5, ["12.5", "TRUE", "2", "done", *[None] * 23, " "]), ("One", 6, ["0.0000001", "#N/A", "1" + "0" * 21])]


def test_cells_of_all_kinds():
    assert list(workbook_rows(workbook({"One": ROWS, "Two &amp; more": '<row r="1"><c r="A1"><v>0</v></c></row>'}, SHARED))) == [*WANT, ("Two & more", 1, ["0"])]


@pytest.mark.parametrize("kept", [0.0, 0.3, 0.9, 0.99])
def test_cut_files_are_damaged(kept):
    whole = workbook({"One": ROWS}, SHARED)
    with pytest.raises(DAMAGED):
        list(workbook_rows(whole[: int(len(whole) * kept)]))


def test_job_sets_damaged_files_aside(spark, scratch):
    good, empty = workbook({"One": ROWS}, SHARED), workbook({"One": ""})
    files = [(1, "a.xlsx", good), (2, "b.xlsx", good[:200]), (3, None, None), (4, "d.xlsx", empty), (5, "a.xlsx", good)]
    rows = [(i, None, None, None, None, name, content) for i, name, content in files]
    spark.createDataFrame(rows, schemas.HEADCOUNT_RETURNS).write.parquet(os.path.join(scratch, "headcount_returns.parquet"))
    got = workbooks_ingest(spark, scratch, os.path.join(scratch, "out")).orderBy("id", "sheet", "row_num").collect()
    assert [tuple(r) for r in got] == [(i, "a.xlsx", *row) for i in (1, 5) for row in WANT]
    aside = spark.read.parquet(os.path.join(scratch, "out", "curated", "damaged_workbooks")).collect()
    assert [tuple(r) for r in aside] == [(2, "b.xlsx")]
