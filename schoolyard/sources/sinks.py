"""Sinks: replace a table, snapshot inputs, export Parquet, publish over JDBC.

Every write replaces its target completely (``mode('overwrite')``), so a
rerun, also after a stop part-way, leaves the same table. Row counts are
read back from what was written, not from a second run of the plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing what was there; return the table read back.

    With ``partition_by`` the table is split into one folder per value, so
    readers filtering on that column prune whole folders. The table is read
    back with the written schema and column order, so partition values keep
    their type.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*[f"`{c}`" for c in df.columns])


def replace_tables(
    writes: Sequence[tuple[DataFrame, str, Sequence[str] | None]], max_parallel: int = 4
) -> list[DataFrame]:
    """Replace several independent tables at once; return them read back, in order.

    Each ``(df, path, partition_by)`` write is its own Spark job submitted
    from its own driver thread, so jobs whose stages have fewer tasks than
    the cluster has cores run side by side instead of one after another.
    A failed write fails the call.
    """
    if len(writes) <= 1:
        return [replace_table(df, path, parts) for df, path, parts in writes]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(writes))) as pool:
        futures = [pool.submit(replace_table, df, path, parts) for df, path, parts in writes]
        return [f.result() for f in futures]


def row_counts(spark: SparkSession, rows: Sequence[tuple[str, DataFrame]], name_col: str) -> DataFrame:
    """One row per (name, table): the table's row count, computed in Spark.

    The tables are stacked with their name and counted in one aggregation,
    so no count passes through the driver.
    """
    stacked = None
    for name, table in rows:
        part = table.select(F.lit(name).alias(name_col))
        stacked = part if stacked is None else stacked.unionByName(part)
    names = spark.createDataFrame([(n,) for n, _ in rows], f"{name_col} string")
    counts = stacked.groupBy(name_col).agg(F.count(F.lit(1)).alias("row_count"))
    return names.join(counts, name_col, "left").select(
        name_col, F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )


def snapshot_tables(tables: Sequence[tuple[str, DataFrame]], target_dir: str, prefix: str = "") -> list[tuple[str, DataFrame]]:
    """Copy each table unchanged to ``target_dir/<prefix><name>``; return the written tables."""
    names = [f"{prefix}{name}" for name, _ in tables]
    stored = replace_tables([(df, f"{target_dir.rstrip('/')}/{n}", None) for n, (_, df) in zip(names, tables)])
    return list(zip(names, stored))


# Renames a table in the default embedded database.
RENAME_SQL = "RENAME TABLE {staging} TO {name}"


def count_jdbc(spark: SparkSession, url: str, table: str, schema: str | None = None,
               properties: dict[str, str] | None = None) -> DataFrame:
    """The number of rows of a database table, counted by the database."""
    name = f"{schema}.{table}" if schema else table
    query = f"(SELECT COUNT(*) AS row_count FROM {name}) counted"
    return spark.read.jdbc(url, query, properties=dict(properties or {})).toDF("row_count").select(
        F.col("row_count").cast("long"))


def write_jdbc(df: DataFrame, url: str, table: str, schema: str | None = None,
               properties: dict[str, str] | None = None,
               rename_sql: str = RENAME_SQL,
               max_connections: int = 16, batch_size: int = 10_000) -> DataFrame:
    """Replace a database table with ``df`` so readers never see a half-written table.

    Executors load a staging table in parallel, over at most
    ``max_connections`` connections (Spark merges partitions beyond that),
    so a large table does not open one connection per partition against the
    database. Then one transaction on the driver's JDBC connection drops the
    old table and renames the staging table into place. ``rename_sql`` is the
    database's rename statement with ``{staging}`` (qualified) and ``{name}``
    (unqualified) placeholders, e.g. ``ALTER TABLE {staging} RENAME TO {name}`` or
    ``EXEC sp_rename '{staging}', '{name}'``. Returns the table read back over JDBC.
    """
    spark = df.sparkSession
    props = dict(properties or {})
    qualified = f"{schema}.{table}" if schema else table
    staging_name = f"{table}__staging"
    staging = f"{schema}.{staging_name}" if schema else staging_name
    write_props = {"numPartitions": str(max_connections), "batchsize": str(batch_size), **props}
    df.write.mode("overwrite").jdbc(url, staging, properties=write_props)
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        if k != "driver":
            jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        meta = conn.getMetaData()
        # Databases fold unquoted names to upper case, to lower case, or keep them.
        folded = str.upper if meta.storesUpperCaseIdentifiers() else str.lower if meta.storesLowerCaseIdentifiers() else str
        found = meta.getTables(None, folded(schema) if schema else None, folded(table), None)
        exists = found.next()
        found.close()
        if exists:
            stmt.executeUpdate(f"DROP TABLE {qualified}")
        stmt.executeUpdate(rename_sql.format(staging=staging, name=table))
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
    return spark.read.jdbc(url, qualified, properties=props)
