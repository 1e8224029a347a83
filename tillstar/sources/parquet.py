"""Plain Parquet datasets, which any engine can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.files import exists


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory; raises ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(path)
    return spark.read.parquet(path)


def write_dataset(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a dataset with Snappy Parquet files and return a DataFrame that reads them."""
    df.write.mode("overwrite").parquet(path, compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(path)
