"""Decoding uploaded .xlsx reports.  The workbooks are made up for the test."""

import datetime as dt
import io
import os
import tempfile
import zipfile

from fieldbill.schemas import WORKBOOK_HEADERS
from fieldbill.streaming.invoices import upload_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _cell(ref, value, shared):
    if value in shared:
        return f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'


def _xlsx(sheets, shared=()):
    shared = list(shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                          for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                                      f'{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   f'relationships">{rels}</Relationships>')
        if shared:
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(
                f"<si><t>{v}</t></si>" for v in shared) + "</sst>")
        for i, (_, cells) in enumerate(sheets):
            rows = {}
            for ref, value in cells:
                rows.setdefault(int(ref.lstrip("ABCDEFGHIJ")), []).append(
                    _cell(ref, value, shared))
            body = "".join(f'<row r="{r}">{"".join(c)}</row>' for r, c in sorted(rows.items()))
            z.writestr(f"xl/worksheets/s{i + 1}.xml",
                       f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


HEADER = [(f"{chr(65 + i)}1", h) for i, h in enumerate(WORKBOOK_HEADERS)]
CRITERIA = ("Search Criteria", [("A1", "Supplier"), ("A2", " Acme Ltd ")])


def _uploads(spark, folder):
    for name in ("a", "b"):
        (folder / f"{name}.xlsx").write_bytes(_xlsx([
            ("Search Criteria", [("A1", "Supplier"), ("A2", "Acme")]),
            ("Results", [("A1", next(iter(WORKBOOK_HEADERS))), ("A2", f"first {name}"), ("A3", f"second {name}")])]))
    return spark.read.format("binaryFile").load(str(folder))


def test_a_batch_of_uploads_is_decoded_once(spark, tmp_path):
    parties = spark.createDataFrame([], "duns string, name string, party_type string")
    rows, rejects, _ = upload_rows(_uploads(spark, tmp_path), parties, dt.datetime(2025, 1, 1))
    for name in ("a", "b"):
        (tmp_path / f"{name}.xlsx").unlink()
    assert rows.count() == 4 and rejects.count() == 0
