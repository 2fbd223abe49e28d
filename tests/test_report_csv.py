"""Report CSV export and import: exact round trip and format details."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

from clearbook.plans import fx, reports
from clearbook.sources.report_csv import (export_report_csv, read_lines, read_report_csv,
                                          report_lines)

SCHEMA = ("name string, day date, amount decimal(12,6), pct double, n bigint")


def test_lines_format(spark):
    rows = [("EUR", dt.date(2019, 1, 31), Decimal("0.874967"), None, 3),
            ('say "hi", twice', dt.date(2019, 12, 1), None, 12345678.5, None),
            ("x", None, Decimal("1"), -0.01, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    lines = [r.line for r in report_lines(df, ["n"]).orderBy("line_no").collect()]
    assert lines[0] == "name,day,amount,pct,n"
    assert set(lines[1:]) == {'"say ""hi"", twice",12/1/2019,NULL,12345678.5,NULL',
                              "x,NULL,1.000000,-0.01,1",
                              "EUR,1/31/2019,0.874967,NULL,3"}


def test_export_writes_one_file_and_reads_back_exactly(spark, root, tmp_path):
    report = fx.mom_rate_change(spark, root)
    folder = str(tmp_path / "reports")
    path = export_report_csv(report, folder, "mom", reports.report_order("mom_rate_change"))
    export_report_csv(report, folder, "mom", reports.report_order("mom_rate_change"))
    files = [f for f in os.listdir(os.path.join(folder, "mom")) if f.endswith(".csv")]
    assert files == ["mom.csv"]
    lines = read_lines(spark, path).orderBy("line_no").collect()
    assert lines[0].line == ",".join(report.columns)
    assert len(lines) == report.count() + 1
    back = read_report_csv(spark, path, report.schema)
    want = sorted(tuple(r) for r in report.collect())
    got = sorted(tuple(r) for r in back.collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-12)
            else:
                assert a == b


def test_import_copes_with_bom_padding_and_grouping(spark, tmp_path):
    # A made-up report file as a spreadsheet tool saves it.
    text = ('\ufeffcountry,usd_base,local_base,pct,day\n'
            'Germany,"  54,028,061 ","  44,604,403.25 ",-6.34,1/31/2019\n'
            '"Korea, Rep.",NULL,12,NULL,NULL\n')
    path = tmp_path / "r.csv"
    path.write_text(text, encoding="utf-8")
    schema = "country string, usd_base bigint, local_base decimal(28,2), pct double, day date"
    from pyspark.sql.types import _parse_datatype_string
    got = read_report_csv(spark, str(path), _parse_datatype_string(schema)).collect()
    assert got[0].asDict() == {"country": "Germany", "usd_base": 54028061,
                               "local_base": Decimal("44604403.25"), "pct": -6.34,
                               "day": dt.date(2019, 1, 31)}
    assert tuple(got[1]) == ("Korea, Rep.", None, Decimal("12.00"), None, None)
    assert read_report_csv(spark, str(path), _parse_datatype_string(schema)).columns[0] == "country"
