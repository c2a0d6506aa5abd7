"""Tables that a job writes to cut lineage, and deletes when it no longer needs them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelhouse.session import shared_dir


BATCH_ROWS = 500


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches that stay small when rows hold long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def once(result: Column) -> Column:
    """``result`` as a column that a later filter reads instead of computing it again.

    Spark copies an expression into filters on it, and so runs a Python function twice.
    """
    return F.explode(F.array(result))


class Scratch:
    """A new folder below the session's shared folder, for the tables of one job.

    A written table survives lost executors and is read column by column.  A table
    that the returned DataFrame still reads must be kept; every other one is dropped.
    """

    def __init__(self, spark: SparkSession, label: str):
        small_batches(spark)
        self.spark = spark
        self.root = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
        self._tables: dict[str, str] = {}

    def path(self, name: str) -> str:
        """A new path for ``name`` in the folder; :meth:`drop` can delete it."""
        self._tables[name] = f"{self.root}/{name}-{uuid.uuid4().hex[:6]}"
        return self._tables[name]

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and read it back."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables written here."""
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._tables[name])
            path.getFileSystem(conf).delete(path, True)
