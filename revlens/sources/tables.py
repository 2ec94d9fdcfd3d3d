"""Read the crawl tables with their explicit schemas; write and read tables made on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.schemas import TABLES
from revlens.session import fresh_dir


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One crawl table (``raw_reviews``, ``review_pages``, ...) from ``data_dir``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def save_dictionary(dictionary: DataFrame, path: str) -> None:
    """Persist a dictionary table (vocabulary or labels) in a new folder for later scoring."""
    dictionary.write.parquet(path)


def load_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a dictionary table written by :func:`save_dictionary`."""
    return spark.read.parquet(path)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back, cutting its lineage."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
