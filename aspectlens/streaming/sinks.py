"""Keyed tables maintained by streaming queries.

A streaming aggregate in update mode emits, per micro-batch, the new value of
every key that changed. ``write_changes`` stores those rows under a folder named
by the batch id, overwriting it, so a batch replayed after a failure writes the
same rows to the same place and nothing is counted twice. ``read_latest`` gives
the published view: per key, the row of the highest batch id. ``compact`` folds
the batch folders into one snapshot so the view stays cheap to read.
``upsert_state`` is for queries that need the view in every batch: it keeps
snapshots by itself and reads only the batches since the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BATCH_COLUMN = "batch_id"
#: Batches from one snapshot of a state table to the next.
SNAPSHOT_EVERY = 20


def write_changes(changes: DataFrame, batch_id: int, path: str) -> None:
    """Store the changed rows of one micro-batch (idempotent per batch id)."""
    changes.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def upsert_writer(path: str):
    """A ``foreachBatch`` function that upserts each batch's changed rows into ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, path)
    return write


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """One row per key: the version written by the latest batch.

    A window over the key, newest batch first; one shuffle by key.
    """
    return _newest_rows(spark.read.parquet(path), keys)


def _newest_rows(stored: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in stored.columns if c not in keys and c != BATCH_COLUMN]
    newest = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return (stored.withColumn("_rank", F.row_number().over(newest))
            .where(F.col("_rank") == 1).select(*keys, *values))


def upsert_state(changes: DataFrame, batch_id: int, path: str, keys: list[str],
                 snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Store a batch's changed rows under ``path`` and return the latest row of every key.

    Every ``snapshot_every``-th batch also stores that view, under ``<path>_snapshots``. Later
    batches read it and the changes since, so their cost does not grow with the age of the
    stream. Batch ids count up from 0, as those of a streaming query do. A replayed batch
    writes the same folders again. Folders older than the last snapshot are never read by this
    function and may be archived.
    """
    spark, snapshots = changes.sparkSession, f"{path}_snapshots"
    write_changes(changes, batch_id, path)
    base = (batch_id - 1) // snapshot_every * snapshot_every
    stored = spark.read.parquet(path)
    if base > 0:
        earlier = spark.read.parquet(f"{snapshots}/{BATCH_COLUMN}={base}").withColumn(BATCH_COLUMN, F.lit(base))
        stored = stored.where(F.col(BATCH_COLUMN) > base).unionByName(earlier)
    current = _newest_rows(stored, keys)
    if batch_id > 0 and batch_id % snapshot_every == 0:
        write_changes(current, batch_id, snapshots)
        current = spark.read.parquet(f"{snapshots}/{BATCH_COLUMN}={batch_id}")
    return current


def compact(spark: SparkSession, path: str, keys: list[str], snapshot_path: str) -> DataFrame:
    """Write the latest view of ``path`` as a plain keyed table at ``snapshot_path``."""
    read_latest(spark, path, keys).write.mode("overwrite").parquet(snapshot_path)
    return spark.read.parquet(snapshot_path)
