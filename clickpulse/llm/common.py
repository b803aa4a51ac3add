"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept back for testing: CRC-32 of its id as text leaves 2 modulo 4. Null ids are not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
