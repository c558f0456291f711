"""Writing and reading the library's own tables.

Tables are Parquet folders.  Writes go through Spark's file committer, so a
failed or retried job leaves either the old files or the complete new ones,
never a mix; ``overwrite`` with dynamic partition overwrite replaces only the
partitions a write touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
    dynamic_partitions: bool = False,
) -> None:
    """Write ``df`` as a Parquet table at ``path``.

    ``mode`` is a DataFrameWriter save mode ('overwrite', 'append',
    'errorifexists').  With ``dynamic_partitions`` an overwrite replaces only the
    partitions present in ``df``.  A partitioned write is not shuffled on its
    partition columns first: each task writes its own rows of every partition it
    holds, which costs no extra shuffle of the whole table.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_written(
    spark: SparkSession, path: str, schema: T.StructType, columns: list[str] | None = None
) -> DataFrame:
    """Read a table written by this library with its declared schema (partition columns included)."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*(columns or schema.fieldNames()))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` has finished: its committer leaves a marker last."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote in this run and no longer needs.

    The marker goes first, so that a removal stopped halfway never leaves a folder that looks
    complete but lacks rows.
    """
    for part in (f"{path}/_SUCCESS", path):
        written = spark._jvm.org.apache.hadoop.fs.Path(part)
        written.getFileSystem(spark._jsc.hadoopConfiguration()).delete(written, True)


def schema_of(df: DataFrame) -> T.StructType:
    """The schema a table is read back with: the frame's own types, all nullable."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])
