"""Session helpers: recommended settings and the shared work folder.

Jobs that cut lineage or stage intermediate tables write under the folder that
the cluster names in ``spark.checkpoint.dir``. On a cluster that setting must
point at shared storage; only a local master gets a private fallback folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every clearbook job expects. AQE re-plans joins at runtime
#: (broadcast when a side turns out small, split skewed partitions such as the
#: big reseller's orders) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "clearbook",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``. When it is unset and the master is
    local, a fresh private folder is created and registered with the
    SparkContext (the setting itself cannot change once the context runs);
    on a cluster an unset value is an error, since a machine-local folder
    would be lost with its executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for clearbook jobs")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clearbook-ckpt-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the checkpoint root and read back from there.

    Later jobs read the files, so neither they nor a lost executor repeat the
    work behind ``df``. Empty tables keep their schema.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Where jobs write their reports unless told otherwise.

    ``clearbook.output.dir`` wins; otherwise an ``output`` folder beside the
    checkpoints.
    """
    configured = spark.conf.get("clearbook.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/output"
