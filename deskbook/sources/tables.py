"""Scan the back-office tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskbook.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one logical table with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    read is a plain ``spark.read.parquet``; operators select only what they use.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
