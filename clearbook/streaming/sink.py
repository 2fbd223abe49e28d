"""Exactly-once result tables for ``foreachBatch`` sinks.

A streaming query may replay its last micro-batch after a failure. Result
tables written from ``foreachBatch`` therefore commit by micro-batch id: each
commit writes a complete new version under ``<path>/v<batch_id>`` and then
replaces a one-line JSON marker naming it. A replayed batch id at or below the
marker is skipped; a batch that died before its marker is simply redone. Readers
always see the version the marker names.

Result tables kept this way are small (one row per merchant batch, per
currency or per hour); large outputs are written append-only instead.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clearbook.sources.files import read_text, replace_text


class VersionedTable:
    """A Parquet table replaced as a whole on each committed micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def marker(self) -> dict | None:
        text = read_text(self.spark, f"{self.path}/committed.json")
        return json.loads(text) if text else None

    def read(self) -> DataFrame:
        m = self.marker()
        if m is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v{m['batch_id']}")

    def commit(self, batch_id: int, df: DataFrame) -> bool:
        """Write ``df`` as the version of ``batch_id``; False if already committed."""
        m = self.marker()
        if m is not None and m["batch_id"] >= batch_id:
            return False
        df.select(*self.schema.fieldNames()).write.mode("overwrite") \
            .parquet(f"{self.path}/v{batch_id}")
        replace_text(self.spark, f"{self.path}/committed.json", json.dumps({"batch_id": batch_id}))
        return True


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
