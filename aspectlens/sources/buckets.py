"""Stored tables cut into folders by a hash of a key, so that a change rewrites few files.

A change finds the folders that hold changed rows, and only those are written again. The
files of all other folders keep their names and content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectlens.session import checkpointed
from aspectlens.sources.files import BUCKET_COLUMN

BUCKETS = 32


def bucket_of(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def write_buckets(df: DataFrame, path: str, keys: list[str], buckets: int = BUCKETS) -> None:
    """Write ``df`` to the new folder ``path``, one folder per bucket.

    The rebalance hint gathers a bucket's rows into few files and still splits one that is
    much larger than the others.
    """
    (df.withColumn(BUCKET_COLUMN, bucket_of(keys, buckets)).hint("rebalance", BUCKET_COLUMN)
     .write.partitionBy(BUCKET_COLUMN).parquet(path))


def changed_buckets(rows: DataFrame) -> dict[int, int]:
    """{bucket: number of ``rows`` in it}: at most one small row per bucket reaches the driver."""
    return {r[0]: r[1] for r in rows.groupBy(BUCKET_COLUMN).agg(F.count(F.lit(1))).collect()}


def rewrite_buckets(spark: SparkSession, path: str, touched: Iterable[int],
                    change: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the rows of the ``touched`` buckets at ``path`` by what ``change`` makes of them.

    ``change`` keeps the columns. Its rows are checkpointed first, so no file is read while it
    is replaced. A bucket left without rows is replaced by an empty file.
    """
    touched = sorted(touched)
    if not touched:
        return
    stored = spark.read.parquet(path)
    rows = change(stored.where(F.col(BUCKET_COLUMN).isin(touched))).select(stored.columns).transform(checkpointed)
    (rows.hint("rebalance", BUCKET_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET_COLUMN).parquet(path))
    for bucket in set(touched) - set(changed_buckets(rows)):
        rows.drop(BUCKET_COLUMN).limit(0).write.mode("overwrite").parquet(f"{path}/{BUCKET_COLUMN}={bucket}")
