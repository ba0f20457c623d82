"""Exact ranks inside groups without sorting any group in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aspectlens.session import checkpointed


def rank_within_groups(df: DataFrame, groups: list[str], order: list[str],
                       rank_col: str = "rank") -> DataFrame:
    """Add a 1-based row number per group, ordered by ``order`` (unique per group).

    A plain window would sort each group inside one task. Instead the rows are
    range-partitioned on (groups, order), so a large group is spread over many
    partitions in order; each partition counts its rows per group, a running
    sum over those small counts gives every partition's offset, and a row's
    rank is its partition offset plus its position inside the partition.

    The partition numbers are stored with the rows before both steps read them:
    ranges come from a sample, so a second evaluation could cut them elsewhere.
    Rows with a null group or order value are ranked like any other.
    """
    parted = (df.repartitionByRange(*[F.col(c) for c in groups + order])
              .withColumn("_pid", F.spark_partition_id()).transform(checkpointed))
    counts = parted.groupBy(*groups, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    local = Window.partitionBy("_pid", *groups).orderBy(*order)
    ranked = parted.withColumn("_local", F.row_number().over(local))
    offsets = offsets.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(groups)],
                             F.col("_pid").alias("_p"), "_offset")
    same = F.col("_pid") == F.col("_p")
    for i, c in enumerate(groups):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return (ranked.join(offsets, same).drop("_p", *[f"_g{i}" for i in range(len(groups))])
            .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_pid", "_offset", "_local"))
