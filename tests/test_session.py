"""The checkpoint folder on a local session that names none."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
from pyspark.sql import SparkSession
from clearbook.session import checkpoint_root, work_folder
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
assert not spark.conf.get("spark.checkpoint.dir", None)
first = checkpoint_root(spark)
assert checkpoint_root(spark) == first
assert work_folder(spark, "job").startswith(first + "/job-")
assert spark.range(5).checkpoint().count() == 5
print("ok")
"""


def test_local_session_without_a_checkpoint_setting_gets_a_private_folder(tmp_path):
    # An empty configuration folder keeps any site-wide spark-defaults.conf out.
    env = dict(os.environ, SPARK_CONF_DIR=str(tmp_path),
               PYTHONPATH=os.pathsep.join(filter(None, [
                   os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                   os.environ.get("PYTHONPATH")])))
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True,
                          text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.strip().endswith("ok")
