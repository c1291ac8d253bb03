"""Parquet tables in a folder: stored rooms and students, submitted records, removal requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLE_NAMES = ("rooms", "students", "room_docs", "student_docs", "room_removals")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table `<folder>/<name>.parquet`; the scan stays lazy and prunable."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    """Read several tables of one folder by name."""
    return {name: read_table(spark, folder, name) for name in names}


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """A table without rows, which Spark recognises as empty when it plans a job."""
    return spark.range(1).where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
