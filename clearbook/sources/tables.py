"""Typed readers for the input tables.

Each table is one Parquet dataset (a file or a folder of files) named
``<name>.parquet`` under a root folder. Reading applies the declared schema, so
a file with a wider or differently typed column fails loudly instead of
silently changing results, and the scan reads only the columns a plan uses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from clearbook.sources.files import is_folder
from clearbook.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root`` and conform it to its schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def stream_location(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """The folder that a stream of table ``name`` watches, and its file-name pattern.

    A table is a folder of part files, or a single file beside other tables.
    """
    path = table_path(root, name)
    return (path, None) if is_folder(spark, path) else (root, f"{name}.parquet")


@dataclass
class Tables:
    """Lazy access to all input tables under one root folder."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
