"""Streaming jobs: final results, restarts from the checkpoint and replayed files."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clearbook.operators import settlement as T
from clearbook.plans import streams as P
from clearbook.sources.schemas import SETTLEMENT_LINES
from clearbook.streaming import settlement as SS
from table_checks import assert_matches_sql, duck_for, tables_dir

NAMES = ["settlement_stream_batch_totals", "settlement_incremental_merge",
         "settlement_late_rows_stream", "fx_latest_rate_stream", "order_intake_hourly_stream",
         "ledger_change_stream_untagged", "live_batch_differences"]


@pytest.mark.parametrize("name", NAMES)
def test_stream_result_matches_sql(spark, root, duck, name):
    assert_matches_sql(getattr(P, name)(spark, root), duck, getattr(P, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["settlement_stream_batch_totals", "ledger_change_stream_untagged",
                                  "live_batch_differences"])
def test_stream_result_matches_sql_on_odd_rows(spark, name):
    path = tables_dir("sf0.001").replace("sf0.001", "odd")
    assert_matches_sql(getattr(P, name)(spark, path), duck_for(path),
                       getattr(P, name.upper() + "_SQL"))


def _land_chunks(spark, root, tmp_path, n=4):
    """Split the settlement table by load time into ``n`` single files."""
    src = spark.read.parquet(f"{root}/settlement_lines.parquet")
    with_m = src.withColumn("_m", F.unix_micros("loaded_at"))
    qs = with_m.approxQuantile("_m", [i / n for i in range(1, n)], 0.0)
    edges = [None] + qs + [None]
    chunks = []
    for i in range(n):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("_m") > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col("_m") <= edges[i + 1])
        out = str(tmp_path / f"stage{i}")
        with_m.where(cond).drop("_m").coalesce(1).write.parquet(out)
        chunks.append(glob.glob(f"{out}/part-*.parquet")[0])
    return chunks


def test_batch_totals_survive_restart_and_replay(spark, root, tmp_path):
    chunks = _land_chunks(spark, root, tmp_path)
    landing = tmp_path / "landing"
    landing.mkdir()
    table, ckpt = str(tmp_path / "totals"), str(tmp_path / "ckpt")
    for i in (0, 1):
        shutil.copy(chunks[i], landing / f"f{i}.parquet")
    SS.run_batch_totals(spark, str(landing), None, table, ckpt, files_per_trigger=1)
    for i in (2, 3):
        shutil.copy(chunks[i], landing / f"f{i}.parquet")
    # A second delivery of an earlier file must not add anything.
    shutil.copy(chunks[1], landing / "f1_again.parquet")
    got = SS.run_batch_totals(spark, str(landing), None, table, ckpt, files_per_trigger=1)
    want = T.batch_running_totals(T.latest_delivery(spark.read.parquet(f"{root}/settlement_lines.parquet")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_curated_merge_survives_restart_and_replay(spark, root, tmp_path):
    chunks = _land_chunks(spark, root, tmp_path, n=3)
    landing = tmp_path / "landing"
    landing.mkdir()
    log, ckpt = str(tmp_path / "log"), str(tmp_path / "ckpt")
    shutil.copy(chunks[2], landing / "late_first.parquet")
    SS.run_curated_merge(spark, str(landing), None, log, ckpt, files_per_trigger=1)
    shutil.copy(chunks[0], landing / "a.parquet")
    shutil.copy(chunks[1], landing / "b.parquet")
    shutil.copy(chunks[2], landing / "late_again.parquet")
    got = SS.run_curated_merge(spark, str(landing), None, log, ckpt, files_per_trigger=1)
    want = T.latest_delivery(spark.read.parquet(f"{root}/settlement_lines.parquet"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _line(ref, file, loaded, txn, batch=1):
    return (ref, "M", batch, "OR1", txn, None, "Settled", "EUR", Decimal("1.00"), "card", None, file,
            loaded)


def test_late_row_stream_matches_whole_table_rule(spark, tmp_path):
    # Made-up report files landing one after another.
    files = [
        [_line("a1", "f1", dt.datetime(2020, 3, 1), dt.date(2020, 2, 28)),
         _line("a2", "f1", dt.datetime(2020, 3, 1), dt.date(2019, 1, 1))],
        [_line("b1", "f2", dt.datetime(2020, 3, 8), dt.date(2020, 1, 15)),
         _line("b2", "f2", dt.datetime(2020, 3, 8), dt.date(2020, 1, 30)),
         _line("b3", "f2", dt.datetime(2020, 3, 8), dt.date(2020, 6, 30)),
         _line("b4", "f2", dt.datetime(2020, 3, 8), None)],
        [_line("c1", "f3", dt.datetime(2020, 3, 15), dt.date(2020, 5, 30)),
         _line("c2", "f3", dt.datetime(2020, 3, 15), dt.date(2020, 5, 31))],
    ]
    landing = tmp_path / "landing"
    landing.mkdir()
    late, on_time = str(tmp_path / "late"), str(tmp_path / "on_time")
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    for i, rows in enumerate(files):
        out = str(tmp_path / f"stage{i}")
        spark.createDataFrame(rows, SETTLEMENT_LINES).coalesce(1).write.parquet(out)
        shutil.copy(glob.glob(f"{out}/part-*.parquet")[0], landing / f"f{i}.parquet")
        stream = SS.report_stream(spark, str(landing), None, 1)
        SS.run_to_end(SS.late_rows_stream(stream, late, on_time, state, ckpt))
    got = sorted((r.psp_ref, r.watermark) for r in spark.read.parquet(late).collect())
    assert got == [("b1", dt.date(2020, 1, 29)), ("c1", dt.date(2020, 5, 31))]
    everything = spark.createDataFrame([r for f in files for r in f], SETTLEMENT_LINES)
    rule = sorted((r.psp_ref, r.watermark) for r in T.late_rows(everything).collect())
    assert got == rule
    assert spark.read.parquet(on_time).count() == sum(len(f) for f in files) - len(got)
    assert os.path.isdir(ckpt)


def test_load_time_follows_a_line_into_another_batch(spark, tmp_path):
    # Made-up deliveries: a2 moves from batch 1 to batch 2 in a later report file.
    day, loads = dt.date(2020, 3, 1), [dt.datetime(2020, 3, d) for d in (1, 2, 3)]
    files = [[_line("a1", "f1", loads[0], day)], [_line("a2", "f2", loads[1], day)],
             [_line("a2", "f3", loads[2], day, batch=2)]]
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, rows in enumerate(files):
        out = str(tmp_path / f"stage{i}")
        spark.createDataFrame(rows, SETTLEMENT_LINES).coalesce(1).write.parquet(out)
        shutil.copy(glob.glob(f"{out}/part-*.parquet")[0], landing / f"f{i}.parquet")
        got = SS.run_batch_totals(spark, str(landing), None, str(tmp_path / "totals"),
                                  str(tmp_path / "ckpt"))
    want = T.batch_running_totals(T.latest_delivery(
        spark.createDataFrame([r for f in files for r in f], SETTLEMENT_LINES)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_merge_puts_invalid_rows_into_quarantine(spark, root, tmp_path):
    lines = spark.read.parquet(f"{root}/settlement_lines.parquet")
    merged = SS.write_merged(T.latest_delivery(lines), str(tmp_path / "merged"))
    valid = spark.read.parquet(f"{tmp_path}/merged/table=curated")
    invalid = spark.read.parquet(f"{tmp_path}/merged/table=quarantine")
    assert valid.count() == T.curated(lines).count()
    assert sorted(r.reason for r in invalid.collect()) == sorted(
        r.reason for r in T.quarantine(lines).collect())
    assert merged.count() == valid.count() + invalid.count()


def test_on_time_rows_reach_the_batch_totals(spark, root, tmp_path):
    late = SS.run_late_rows(spark, f"{root}", "settlement_lines.parquet", str(tmp_path))
    totals = SS.batch_totals_view(spark, f"{tmp_path}/totals")
    lines = spark.read.parquet(f"{root}/settlement_lines.parquet")
    on_time = T.with_watermark(lines).where(~T.is_late())
    want = T.batch_running_totals(T.latest_delivery(on_time))
    assert late.count() == T.late_rows(lines).count()
    assert totals.exceptAll(want).count() == 0 and want.exceptAll(totals).count() == 0
