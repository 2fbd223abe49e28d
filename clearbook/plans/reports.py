"""Finance report runs: the first-half revenue and exchange-rate reports as CSV.

``revenue_reports_run`` computes both reports and exports each as one CSV
file; ``report_csv_export`` exports the rate report and returns the lines of
the file it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearbook.plans import fx, revenue
from clearbook.session import output_root
from clearbook.sources.report_csv import export_report_csv, read_lines


def report_order(name: str) -> list:
    """Row order of each exported report."""
    if name == "yoy_revenue_h1":
        return [F.col("yoy_usd_pct").asc_nulls_first(), F.col("country")]
    if name == "mom_rate_change":
        return [F.col("currency"), F.col("month_start_date")]
    raise KeyError(name)


def _folder(spark: SparkSession, out_dir: str | None) -> str:
    return (out_dir or f"{output_root(spark)}/reports/run-{uuid.uuid4().hex[:12]}").rstrip("/")


def report_csv_export(spark: SparkSession, root: str, year: int = 2019,
                      out_dir: str | None = None) -> DataFrame:
    """Export the month-over-month rate report as one CSV file; return its lines."""
    report = fx.mom_rate_change(spark, root, year)
    path = export_report_csv(report, _folder(spark, out_dir), "mom_rate_change",
                             report_order("mom_rate_change"))
    return read_lines(spark, path)


def revenue_reports_run(spark: SparkSession, root: str, region: str = "ROW",
                        base_year: int = 2018, current_year: int = 2019,
                        months: tuple[int, ...] = tuple(range(1, 7)), rate_year: int = 2019,
                        out_dir: str | None = None) -> DataFrame:
    """Compute and export both finance reports; one row per report with its row count."""
    folder = _folder(spark, out_dir)
    reports = {
        "yoy_revenue_h1": revenue.yoy_revenue_h1(spark, root, region, base_year, current_year,
                                                 months),
        "mom_rate_change": fx.mom_rate_change(spark, root, rate_year),
    }
    written = []
    for name, report in reports.items():
        path = export_report_csv(report, folder, name, report_order(name))
        written.append((name, spark.read.text(path).count() - 1))
    return spark.createDataFrame(written, "report string, rows bigint")
