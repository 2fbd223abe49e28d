"""Finished reports as CSV files, and reading such files back as typed tables.

Export format: one file, a header row of column names, one line per report
row in report order, values separated by commas, NULL spelled out, dates as
M/d/yyyy without zero padding, numbers in plain notation without grouping,
and text quoted only when it holds a comma, quote or line break (quotes are
doubled). Lines are formatted with built-in column functions on the
executors; only the finished report, a small aggregate, is gathered into the
single task that writes the one file.

Import copes with what spreadsheet tools do to such files: a byte order mark
before the header, numbers padded with spaces and grouped with commas inside
quotes, NULL for missing values and M/d/yyyy dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clearbook.functions.columns import plain_number_string


def _format(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        text = F.date_format(c, "M/d/yyyy")
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(c, "M/d/yyyy H:mm:ss")
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = plain_number_string(c)
    elif isinstance(dtype, T.StringType):
        needs_quotes = c.rlike('[,"\r\n]')
        text = F.when(needs_quotes,
                      F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
                      ).otherwise(c)
    elif isinstance(dtype, T.ArrayType):
        text = F.concat(F.lit('"'), F.to_json(c), F.lit('"'))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("NULL"))


def report_lines(report: DataFrame, order_by: list[Column | str]) -> DataFrame:
    """The CSV file's lines: ``line_no`` from 1 (the header) and ``line``."""
    header = ",".join(report.columns)
    body = F.concat_ws(",", *[_format(F.col(f"`{f.name}`"), f.dataType)
                              for f in report.schema.fields])
    # A report is a finished, small result; numbering it in report order is
    # the one step that needs all of its rows together.
    numbered = report.select(
        (F.row_number().over(Window.orderBy(*order_by)) + 1).cast("int").alias("line_no"),
        body.alias("line"))
    head = report.sparkSession.createDataFrame([(1, header)], "line_no int, line string")
    return head.unionByName(numbered)


def export_report_csv(report: DataFrame, folder: str, name: str,
                      order_by: list[Column | str]) -> str:
    """Write ``report`` as the single file ``<folder>/<name>.csv``; returns its path.

    The folder is rewritten on every run (Spark's overwrite), so a rerun
    replaces the file rather than adding another.
    """
    spark = report.sparkSession
    target = f"{folder.rstrip('/')}/{name}"
    lines = report_lines(report, order_by)
    (lines.repartition(1).sortWithinPartitions("line_no").select("line")
     .write.mode("overwrite").option("lineSep", "\n").text(target))
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    dir_path = jvm.org.apache.hadoop.fs.Path(target)
    fs = dir_path.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(dir_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {target}, found {len(parts)}")
    final = jvm.org.apache.hadoop.fs.Path(f"{target}/{name}.csv")
    fs.rename(parts[0], final)
    return final.toString()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A small text file's lines with their numbers, in file order."""
    raw = spark.read.text(path).withColumn("_pos", F.monotonically_increasing_id())
    return raw.select((F.row_number().over(Window.orderBy("_pos"))).cast("int").alias("line_no"),
                      F.col("value").alias("line"))


def _parse(c: Column, dtype: T.DataType) -> Column:
    text = F.trim(F.regexp_replace(c, "^\ufeff", ""))
    missing = text.isNull() | (text == "") | (F.upper(text) == "NULL")
    if isinstance(dtype, T.StringType):
        value = c
    elif isinstance(dtype, T.DateType):
        value = F.to_date(text, "M/d/yyyy")
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        value = F.to_timestamp(text, "M/d/yyyy H:mm:ss").cast(dtype)
    elif isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                            T.DecimalType, T.DoubleType, T.FloatType)):
        value = F.regexp_replace(text, ",", "").cast(dtype)
    elif isinstance(dtype, T.BooleanType):
        value = text.cast("boolean")
    else:
        raise TypeError(f"unsupported report column type {dtype}")
    return F.when(missing, F.lit(None).cast(dtype)).otherwise(value)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read report CSV files into ``schema``, matching columns by position.

    The header row is skipped and names come from ``schema``, so a byte order
    mark on the first header name cannot leak into the result.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = (spark.read.schema(as_text)
           .option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", True).option("encoding", "UTF-8")
           .csv(path))
    return raw.select([_parse(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
