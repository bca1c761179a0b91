"""Parquet tables stored one per name in a folder (``{folder}/{name}.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def content_key(df: DataFrame) -> str:
    """A short text that changes with the rows of ``df``, whatever their order."""
    row = F.xxhash64(*df.columns)
    found = df.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(F.pmod(row, F.lit(1 << 31)))).first()
    return ":".join(str(v) for v in found)
