"""Working tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagegauge.session import shared_dir


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of a source folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once to the shared folder and returns the table read back.

    This cuts the lineage: later steps survive lost executors without
    computing ``df`` again, and the planner knows the table's real size.  The
    files are this session's own and are removed when its JVM ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column computed once per row.

    As a plain projection the optimizer copies an expression into every later
    use of it; a one-row generator keeps it in place.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
