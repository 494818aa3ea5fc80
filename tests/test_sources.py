"""File readers and staging on small files written here (made up for the test)."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import pickle
import zipfile

import pandas as pd
import pytest

from retailstar.plans.warehouse import load_department_files

RUN = dt.datetime(2025, 1, 1)


def write(folder, name, data: bytes):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def xlsx(rows):
    cells = []
    for r, row in enumerate(rows, start=1):
        cs = "".join(f'<c r="{chr(65 + i)}{r}" t="inlineStr"><is><t>{v}</t></is></c>'
                     for i, v in enumerate(row) if v is not None)
        cells.append(f'<row r="{r}">{cs}</row>')
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             + "".join(cells) + "</sheetData></worksheet>")
    book = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
            '<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


def test_whole_load_from_department_files(spark, tmp_path):
    """Two small departments (made up) go through to the facts in one call."""
    files = {"business/products.csv": "product_id,product_name,product_type,price\nP1,Pen,office,2.00\n",
             "operations/order_data.csv": "order_id,user_id,estimated_arrival,transaction_date\nO1,U1,3days,2023-01-02\n",
             "operations/line_item_data_prices.csv": "order_id,price,quantity\nO1,2.50,4pcs\n",
             "operations/line_item_data_products.csv": "order_id,product_name,product_id\nO1,Pen,P1\n",
             "operations/order_delays.csv": ""}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    folders = {d: str(tmp_path / d) for d in ("business", "operations")}
    tables, summary = load_department_files(spark, folders, RUN)
    sale = tables["fact_sales"].collect()
    assert [(r.order_id, r.product_key, r.order_date_key, float(r.sale_amount)) for r in sale] == [("O1", 1, 20230102, 10.0)]
    assert {(r.department, r.file_name) for r in summary.where("status = 'failed'").collect()} == {("operations", "order_delays.csv")}
    assert tables["dim_staff"].count() == 0
    with pytest.raises(ValueError):
        load_department_files(spark, {"sales": str(tmp_path)}, RUN)
