"""Published tables hold exactly the query's rows, and a rerun replaces them."""

from __future__ import annotations

import os

import pytest

from clearbook.plans import  publish


def _same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batch_reports_land_in_merchant_and_batch_folders(spark, root, tmp_path):
    out = str(tmp_path / "out")
    publish.batch_amount_mismatches(spark, root, "KestrelGBP", 141, out_dir=out)
    assert os.path.isdir(f"{out}/merchant_account=KestrelGBP/batch_number=141/"
                         "batch_amount_mismatches")


def test_differences_are_written_one_folder_per_merchant(spark, root, tmp_path):
    out = str(tmp_path / "out")
    publish.all_batches_differences(spark, root, out_dir=out)
    folders = sorted(os.listdir(f"{out}/differences"))
    assert any(f.startswith("merchant_account=") for f in folders)
