"""Reading the Parquet tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft import schemas
from weft.session import path_join


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    Tables with a declared schema are read with it, so a file whose physical
    types drift fails loudly instead of silently changing results; only the
    columns a query uses are scanned (Parquet column pruning).
    """
    path = path_join(folder, f"{name}.parquet")
    schema = schemas.BY_NAME.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
