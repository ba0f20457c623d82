"""Stream sources over folders of arriving table files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aspectlens.sources import schemas
from aspectlens.sources.tables import table_path


def _is_single_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream over ``path``, oldest files first.

    ``path`` is either a folder that new files land in or a single file (the
    stream then watches its parent folder for that file name only). The schema is
    declared, so the stream never infers types from the first file it sees.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_single_file(spark, path):
        parent, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored table ``name`` of ``data_dir`` read as a stream."""
    return read_stream(spark, table_path(data_dir, name), schemas.TABLES[name], max_files_per_trigger)
