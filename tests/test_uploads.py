"""Upload validation and parsing against a plain Python reading of the same CSV text."""

import csv
import os

import pytest

from ledgerlens.operators import uploads
from ledgerlens.schema import FEATURE_UPLOADS_SCHEMA, INTEGER_INPUTS, MODEL_INPUTS


def reference_validate(content):
    lines = content.replace("\r\n", "\n").split("\n")
    header = next(csv.reader([lines[0]])) if lines and lines[0] != "" else []
    missing = [c for c in MODEL_INPUTS if c not in header]
    data = [ln for ln in lines[1:] if ln != ""]
    return not missing, missing, len(data)


def _num(text, integer):
    if text is None or text == "":
        return None
    try:
        v = float(text)
    except ValueError:
        return None
    if integer:
        return int(v) if v == int(v) else None
    return v


def reference_parse(upload_id, content):
    ok, _, _ = reference_validate(content)
    if not ok:
        return []
    lines = content.replace("\r\n", "\n").split("\n")
    header = next(csv.reader([lines[0]]))
    out = []
    for row_no, line in enumerate([ln for ln in lines[1:] if ln != ""], start=1):
        cells = next(csv.reader([line]))
        cell = {name: (cells[i] if i < len(cells) else None) for i, name in reversed(list(enumerate(header)))}
        ident = None
        for name in ("customer_id", "CustomerID"):
            if name in cell and cell[name] not in (None, ""):
                ident = _num(cell[name], True)
                break
        out.append((upload_id, row_no, ident, *[_num(cell.get(c), c in INTEGER_INPUTS) for c in MODEL_INPUTS]))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def upload_table(request, spark, data_root):
    return spark.read.parquet(os.path.join(data_root, request.param, "feature_uploads.parquet"))


def test_validate_matches_reference(upload_table):
    got = {r.upload_id: (r.accepted, list(r.missing), r.data_rows) for r in uploads.validate_uploads(upload_table).collect()}
    want = {r.upload_id: reference_validate(r.content) for r in upload_table.collect()}
    assert got == want
    assert any(not v[0] for v in want.values())


def test_parse_matches_reference(upload_table):
    got = sorted(tuple(r) for r in uploads.parse_uploads(upload_table).collect())
    want = sorted(row for r in upload_table.collect() for row in reference_parse(r.upload_id, r.content))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        for a, b in zip(g[3:], w[3:]):
            assert (a is None and b is None) or a == pytest.approx(b)


def test_edge_cases(spark):
    # Made-up files for the test: quoted commas and quotes, CRLF, blank lines,
    # a misspelt column, a header-only file, ids written as decimals.
    header = ",".join(MODEL_INPUTS)
    files = [
        (1, f'customer_id,note,{header}\r\n12345.0,"a, ""b""",1,2,3.5,4.5,5,0.1,0,0\r\n\r\n,x,1,2,3,4,5,6,7,8\r\n'),
        (2, header.replace("frequency", " frequency", 1) + "\n1,2,3,4,5,6,7,8\n"),
        (3, header + "\n"),
        (4, "CustomerID," + header + "\n7.0,1,,3,4,5,6,7,8\n"),
    ]
    df = spark.createDataFrame([(i, None, f"f{i}.csv", c) for i, c in files], FEATURE_UPLOADS_SCHEMA)
    verdict = {r.upload_id: (r.accepted, list(r.missing), r.data_rows) for r in uploads.validate_uploads(df).collect()}
    assert verdict[1] == (True, [], 2)
    assert verdict[2] == (False, ["frequency"], 1)
    assert verdict[3] == (True, [], 0)
    rows = {(r.upload_id, r.row_no): r for r in uploads.parse_uploads(df).collect()}
    assert rows[(1, 1)].customer_id == 12345 and rows[(1, 1)].monetary == 3.5
    assert rows[(1, 2)].customer_id is None
    assert rows[(4, 1)].customer_id == 7 and rows[(4, 1)].frequency is None
    assert not any(k[0] in (2, 3) for k in rows)
