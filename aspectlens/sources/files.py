"""File readers and writers at the edges of the jobs, and keyed table publishing.

Between stages the jobs use Parquet; these helpers keep the row-oriented
formats the surrounding tools exchange (JSON Lines, CSV, plain text) and make
them round-trip safely: quoted commas, double quotes, line breaks, tabs and
leading or trailing blanks survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aspectlens.session import checkpointed

# CSV options that survive any text: RFC 4180 quoting (a quote is doubled),
# fields may span lines, and blanks at either end are kept.
CSV_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "lineSep": "\n",
}
# An unquoted empty field is NULL and a quoted one ("") is the empty string: the
# reader's null marker is a value no text contains, so the two never merge.
CSV_READ_OPTIONS = {
    "nullValue": "\u0000\u0001null",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON Lines with a declared schema; inference only when no schema is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).json(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False,
             with_file_name: bool = False) -> DataFrame:
    """CSV with a declared schema; quoted fields may hold separators and line breaks.

    ``with_file_name`` adds ``shard``, the name of the file each row came from.
    Multi-line CSV files are read whole by one task each, so many moderate
    files parallelise better than one large file.
    """
    df = (spark.read.options(**CSV_READ_OPTIONS).option("header", str(header).lower())
          .schema(schema).csv(path))
    if with_file_name:
        df = df.withColumn("shard", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1))
    return df


def read_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """A scorecard written as JSON Lines, read with its fixed 20-column schema."""
    from aspectlens.sources.schemas import SCORECARD
    return read_json(spark, path, SCORECARD)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """A labelled CSV set (with header): ``label`` and ``text`` picked by name.

    Every column is read as text and ``label`` is converted with ``try_cast``,
    so a stray value becomes NULL instead of failing the job.
    """
    df = spark.read.options(**CSV_READ_OPTIONS).option("header", "true").csv(path)
    return df.select(F.col("label").try_cast("int").alias("label"), F.col("text"))


def read_shards(spark: SparkSession, directory: str, schema: T.StructType,
                pattern: str = "*.json") -> DataFrame:
    """Every JSON Lines file in ``directory`` matching ``pattern`` in one scan,
    with ``shard`` naming the file each row came from."""
    df = spark.read.schema(schema).option("pathGlobFilter", pattern).json(directory)
    return df.withColumn("shard", F.col("_metadata.file_name"))


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    (df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("header", str(header).lower())
     .csv(path))


def write_text_pairs(df: DataFrame, key: str, value: str, path: str,
                     mode: str = "errorifexists") -> None:
    """One ``[key, value]`` JSON array per line; line breaks inside text are escaped."""
    df.select(F.to_json(F.array(F.col(key), F.col(value))).alias("value")) \
        .write.mode(mode).text(path)


def read_table_if_exists(spark: SparkSession, path: str, schema: T.StructType, format: str = "parquet",
                         options: dict[str, str] | None = None) -> DataFrame | None:
    try:
        return spark.read.schema(schema).format(format).options(**(options or {})).load(path)
    except Exception as exc:  # missing path
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


BUCKET_COLUMN = "key_bucket"


def publish_table(df: DataFrame, path: str, keys: list[str], mode: str = "upsert",
                  format: str = "parquet", options: dict[str, str] | None = None,
                  buckets: int | None = None) -> DataFrame:
    """Publish ``df`` at ``path`` keyed by ``keys``.

    ``mode="overwrite"`` replaces the table. ``mode="upsert"`` replaces the rows
    whose keys appear in ``df`` and keeps the others. ``mode="sync"`` upserts and
    also deletes rows whose keys are no longer in ``df``. Re-running with the
    same input leaves the table unchanged. The merged rows are checkpointed to
    the session's checkpoint folder before the overwrite, so the write never
    reads the files it replaces. Returns the published table as stored.

    With ``buckets`` the table is partitioned by a hash of the key into that
    many folders. An upsert then reads and rewrites only the folders holding a
    changed key (dynamic partition overwrite), so refreshing a few rows of a
    large table does not rewrite all of it. Only the bucket numbers, at most
    ``buckets`` integers, reach the driver.
    """
    spark = df.sparkSession
    writer_opts = dict(options or {})
    if buckets:
        df = df.withColumn(BUCKET_COLUMN, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    schema = df.schema
    current = None
    if mode == "upsert":
        current = read_table_if_exists(spark, path, schema, format, writer_opts)
    if mode not in ("overwrite", "sync", "upsert"):
        raise ValueError(f"unknown publish mode: {mode!r}")
    if current is None:
        merged = df
    else:
        if buckets:
            touched = [r[0] for r in df.select(BUCKET_COLUMN).distinct().collect()]
            current = current.where(F.col(BUCKET_COLUMN).isin(touched))
        kept = current.join(df.select(*keys), keys, "left_anti")
        merged = kept.unionByName(df).transform(checkpointed)
    writer = merged.write.mode("overwrite").format(format).options(**writer_opts)
    if buckets:
        partial = mode == "upsert" and current is not None
        writer = (writer.partitionBy(BUCKET_COLUMN)
                  .option("partitionOverwriteMode", "dynamic" if partial else "static"))
    writer.save(path)
    stored = spark.read.schema(schema).format(format).options(**writer_opts).load(path)
    return stored.drop(BUCKET_COLUMN) if buckets else stored
