"""Intermediate tables in the shared folder, so that later steps survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.session import new_work_dir

# Removes a finished step's shuffle files at once; nothing reads them, as the step is stored.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free


class Staging:
    """Writes steps of one job as Parquet and removes those no longer needed.

    A staged table cuts the lineage: what reads it never recomputes the steps before
    it.  Only folders that this object wrote are ever removed.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_work_dir(spark, job)
        self._paths: dict[int, str] = {}
        self._count = 0

    def write(self, df: DataFrame, *partition_by: str) -> DataFrame:
        self._count += 1
        path = f"{self.root}/{self._count:03d}"
        conf = self.spark.conf
        before = conf.get(RELEASE_SHUFFLES, "false")
        conf.set(RELEASE_SHUFFLES, "true")
        try:
            df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
        finally:
            conf.set(RELEASE_SHUFFLES, before)
        staged = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(staged)] = path
        return staged

    def drop(self, *staged: DataFrame) -> None:
        """Remove tables that this object wrote and that no later step reads."""
        for df in staged:
            path = self._paths.pop(id(df), None)
            if path:
                hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                conf = self.spark._jsc.hadoopConfiguration()
                hadoop_path.getFileSystem(conf).delete(hadoop_path, True)
