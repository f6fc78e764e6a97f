"""File-stream sources with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_glob(path: str) -> str:
    """A glob for a file-stream source. A file source needs a folder or a glob;
    a folder is used as it is, and a single file (such as ``x.parquet``) is
    turned into a glob that matches only itself by bracketing its last letter."""
    trimmed = path.rstrip("/")
    if any(ch in trimmed for ch in "*?[{"):
        return trimmed
    return f"{trimmed[:-1]}[{trimmed[-1]}]"


def read_parquet_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path`` (sub-folders included) in
    arrival order."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(path))
