"""Top-1 per key and global dense numbering, both without single-task steps.

``latest_per_key`` replaces ``row_number() ... = 1``: it aggregates the
maximum of a struct whose leading fields are the ordering, so Spark runs a
partial (map-side) aggregation before the shuffle. A key holding a third of
all rows is reduced to one row per map task before it moves.

``dense_ids`` numbers distinct keys 1..n in sorted order like ``dense_rank``
over the whole data, but without an unpartitioned window: keys are range
partitioned (sampled bounds keep partitions balanced), numbered inside each
partition, and shifted by the sizes of the partitions before them. Only one
row per partition reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the largest ``order`` values.

    ``order`` is compared left to right (NULL smallest, so NULLs lose as in a
    descending sort with NULLs last). Remaining ties are broken by the payload
    columns, so the result never depends on partitioning. For an ascending
    tie-breaker pass a negated numeric column.
    """
    payload = [c for c in (payload if payload is not None else df.columns) if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)] + [F.col(c).alias(c) for c in payload]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def _numbered_partitions(keys: DataFrame, key: str, partitions: int | None) -> DataFrame:
    spark: SparkSession = keys.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        keys.repartitionByRange(n, F.col(key).asc_nulls_first())
        .sortWithinPartitions(F.col(key).asc_nulls_first())
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    work_dir(spark)
    # A reliable checkpoint fixes the partition layout and ids, so the count
    # job and the numbering job see the same rows even after lost executors.
    return ranged.checkpoint(eager=True)


def dense_ids(keys: DataFrame, key: str, id_col: str = "dense_id", partitions: int | None = None) -> DataFrame:
    """Number the rows of ``keys`` (unique on ``key``) 1..n in ascending key order.

    ``keys`` may carry other columns; they are kept. NULL sorts first. Keys
    compare in binary string order, as ``dense_rank`` does.
    """
    ranged = _numbered_partitions(keys, key, partitions)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, not by the data.
    offsets = sizes.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(id_col, F.col("_offset") + local + 1)
    return numbered.drop("_pid", "_mid", "_offset")


def dense_ids_by_prefix(keys: DataFrame, key: str, id_col: str = "dense_id", length: int = 8) -> DataFrame:
    """As :func:`dense_ids`, for keys whose first ``length`` characters take few values, such as dates of birth.

    Keys are numbered among those with the same prefix, after all keys with smaller prefixes. Nothing is stored or
    computed ahead, so the plan can serve a view. One row per prefix meets in one task.
    """
    prefixed = keys.withColumn("_prefix", F.substring(key, 1, length))
    earlier = Window.orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)
    offsets = prefixed.groupBy("_prefix").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col("_prefix").alias("_of"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_prefix").orderBy(key))
    return prefixed.withColumn("_place", place).join(offsets, F.col("_prefix").eqNullSafe(F.col("_of"))).withColumn(
        id_col, F.col("_offset") + F.col("_place")).drop("_prefix", "_of", "_place", "_offset")


def with_dense_id(df: DataFrame, key: str, id_col: str = "dense_id", partitions: int | None = None) -> DataFrame:
    """Add ``dense_rank`` of ``key`` over all rows of ``df`` (equal keys share an id)."""
    distinct_keys = df.select(F.col(key).alias("_dense_key")).distinct()
    ids = dense_ids(distinct_keys, "_dense_key", id_col, partitions)
    return df.join(ids, df[key].eqNullSafe(F.col("_dense_key")), "left").drop("_dense_key")
