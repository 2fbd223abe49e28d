"""Results that stay right when tables are folders, calls repeat, or a run stops half-way."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from clearbook.plans import ledger_checks, publish, streams
from clearbook.sources.files import read_text, replace_text
from clearbook.sources.schemas import TABLE_SCHEMAS
from clearbook.streaming.sink import VersionedTable
from table_checks import assert_same_rows


@pytest.fixture(scope="module")
def folder_tables(spark, root, tmp_path_factory):
    """The smallest table set with every table stored as a folder of part files."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in TABLE_SCHEMAS:
        spark.read.parquet(f"{root}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("name", ["settlement_stream_batch_totals", "settlement_incremental_merge",
                                  "fx_latest_rate_stream", "order_intake_hourly_stream",
                                  "ledger_change_stream_untagged"])
def test_streams_read_tables_stored_as_folders(spark, root, folder_tables, name):
    stream = getattr(streams, name)
    expected = stream(spark, root).collect()
    assert expected
    assert_same_rows(stream(spark, folder_tables).collect(), expected)


def test_a_later_call_leaves_earlier_results_alone(spark, root):
    first = publish.mom_rate_change(spark, root)
    rows = first.collect()
    publish.mom_rate_change(spark, os.path.join(os.path.dirname(root), "odd"))
    assert first.collect() == rows
    ingested = publish.settlement_report_ingest(spark, root)
    publish.settlement_quarantine(spark, root)
    assert ingested.count() > 0


def test_published_reports_keep_their_order(spark, root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        refs = [r.settlement_ref or "" for r in publish.batch_full_comparison(spark, root).collect()]
        amounts = [r.ledger_amount for r in publish.batch_mismatched_or_missing(spark, root).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert refs == sorted(refs)
    known = [a for a in amounts if a is not None]
    assert amounts[:len(known)] == sorted(known, reverse=True)


def test_a_stop_before_the_marker_keeps_the_committed_version(spark, tmp_path):
    schema = spark.createDataFrame([(1,)], "n int").schema
    table = VersionedTable(spark, str(tmp_path / "t"), schema)
    table.commit(0, spark.createDataFrame([(1,)], schema))
    spark.createDataFrame([(2,)], schema).write.parquet(f"{table.path}/v1")     # stopped here
    assert [r.n for r in table.read().collect()] == [1]
    table.commit(1, spark.createDataFrame([(3,)], schema))
    assert [r.n for r in table.read().collect()] == [3]
    replace_text(spark, f"{table.path}/note", "a")
    replace_text(spark, f"{table.path}/note", "b")
    assert read_text(spark, f"{table.path}/note") == "b"


def test_ledger_copy_reaches_the_latest_edit_in_any_time_zone(spark, root, tmp_path, monkeypatch):
    import time
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        marker = ledger_checks.ledger_sync_job(spark, root, str(tmp_path / "copy"))
    finally:
        monkeypatch.undo()
        time.tzset()
    latest = spark.read.parquet(f"{root}/ledger_docs.parquet").selectExpr(
        "unix_micros(max(last_modified))").first()[0]
    until = dt.datetime.fromisoformat(marker["until"])
    assert until == dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=latest)
