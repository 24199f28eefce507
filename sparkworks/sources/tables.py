"""Loading the named input tables of a data folder.

Each table is one Parquet file ``<folder>/<name>.parquet``.  Readers select
only the columns a job needs, so the scan's ``ReadSchema`` stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread an input read in fewer partitions than the cluster has cores.

    A small table stored as one file is read by one task; per-row parsing of
    it then runs on one core.  Large inputs already arrive in many splits and
    are returned unchanged, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, *cols: str) -> DataFrame:
    """The named table, restricted to ``cols`` when any are given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*cols) if cols else df


def read_text_table(spark: SparkSession, data_dir: str, name: str, *cols: str) -> DataFrame:
    """A table of text records to parse per row, spread over the cores."""
    return spread(read_table(spark, data_dir, name, *cols))
