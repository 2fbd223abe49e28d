"""Small files beside tables, on any file system that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    target, fs = _path(spark, path)
    return fs.exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    target, fs = _path(spark, path)
    return fs.getFileStatus(target).isDirectory()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, or None if there is no such file."""
    target, fs = _path(spark, path)
    if not fs.exists(target):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(target)
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` beside ``path``, then put it in place with one overwriting rename."""
    target, fs = _path(spark, path)
    written, _ = _path(spark, f"{path}.tmp")
    stream = fs.create(written, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    overwrite = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(written), fs.makeQualified(target), overwrite)
