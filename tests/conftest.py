"""Shared fixtures: a local Spark session and DuckDB views of the smallest table set."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from table_checks import duck_for, tables_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("ckpt")
    session = (SparkSession.builder.master("local[4]")
               .appName("clearbook-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", str(ckpt))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root() -> str:
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def duck(root):
    return duck_for(root)
