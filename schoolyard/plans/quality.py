"""Load gates and reconciliation: column profiles, promised NOT NULLs, cross-source ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructField, StructType

from ..functions import ids


def _comparable_text(field: StructField) -> Column:
    """The value as text that is equal exactly when the values are equal."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (StructType, ArrayType, MapType)):
        return F.to_json(c)
    if isinstance(field.dataType, BinaryType):
        return F.hex(c)
    return c.cast("string")


def _column_values(table_no: int, df: DataFrame) -> DataFrame:
    """One row per (row, column): table number, column number and the value as text."""
    pairs = F.array(*[
        F.struct(F.lit(i).alias("column_no"), _comparable_text(field).alias("value"))
        for i, field in enumerate(df.schema.fields)
    ])
    return df.select(F.lit(table_no).alias("table_no"), F.inline(pairs))


def column_profile(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Rows, NULLs, blank texts and distinct non-NULL values of every top-level column of every table.

    All tables are unpivoted into one stream of (table, column, value) and
    aggregated twice: first per distinct value (map-side partial counts, so a
    value repeated in a third of the rows is reduced before the shuffle), then
    per column. One shuffle serves every column of every table, and the plan
    size does not grow with the number of columns. Nested values (structs,
    lists) are compared as whole values.
    """
    spark = tables[0][1].sparkSession
    columns = spark.createDataFrame(
        [
            (t, i, name, field.name, field.dataType.simpleString(), isinstance(field.dataType, StringType))
            for t, (name, df) in enumerate(tables)
            for i, field in enumerate(df.schema.fields)
        ],
        "table_no int, column_no int, table_name string, column_name string, column_type string, is_text boolean",
    )
    values = None
    for t, (_, df) in enumerate(tables):
        v = _column_values(t, df)
        values = v if values is None else values.unionByName(v)
    per_value = values.groupBy("table_no", "column_no", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("table_no", "column_no").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.when(F.trim("value") == "", F.col("n"))).alias("blanks_if_text"),
        F.count("value").alias("distinct_values"),
    )
    # A table without rows has no values; its columns still get a row with zeros.
    joined = columns.join(per_column, ["table_no", "column_no"], "left")
    rows_per_table = F.max(F.coalesce("rows", F.lit(0))).over(Window.partitionBy("table_no"))
    return joined.select(
        "table_name",
        "column_name",
        "column_type",
        rows_per_table.cast("long").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
        F.when(F.col("is_text"), F.coalesce("blanks_if_text", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("blanks"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
    )


def column_quality_profile(tables: Sequence[tuple[str, DataFrame]], not_null: dict[str, Sequence[str]]) -> DataFrame:
    """Profiles of all tables; evaluating it fails when a promised NOT NULL column holds NULL."""
    out = column_profile(tables)
    promised = F.lit(False)
    for name, cols in not_null.items():
        promised = promised | ((F.col("table_name") == name) & F.col("column_name").isin(list(cols)))
    message = F.concat(F.lit("NULL in never-NULL column "), F.col("table_name"), F.lit("."), F.col("column_name"))
    # As a filter the check holds whichever columns a reader selects, a bare count included.
    return out.where(F.when(promised & (F.col("nulls") > 0), F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))


def require_not_null(tables: Sequence[tuple[str, DataFrame]], not_null: dict[str, Sequence[str]]) -> None:
    """Fail when a promised NOT NULL column holds NULL. Reads only those columns."""
    counts = None
    for name, df in tables:
        for column in not_null.get(name, ()):
            row = df.where(F.col(f"`{column}`").isNull()).select(F.lit(f"{name}.{column}").alias("column")).limit(1)
            counts = row if counts is None else counts.unionByName(row)
    broken = [r["column"] for r in counts.collect()] if counts is not None else []
    if broken:
        raise ValueError(f"NULL in never-NULL columns: {', '.join(sorted(broken))}")


def _normalised_id(c) -> F.Column:
    return F.rtrim(ids.strip_hyphens(c))


def cross_source_persons(persons: DataFrame, admin_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Which sources (roster, admin extracts, admission events) know each national id."""
    def source(df: DataFrame, col, flag_name: str) -> DataFrame:
        key = _normalised_id(col)
        return df.select(key.alias("national_id")).where(
            F.col("national_id").isNotNull() & (F.col("national_id") != "")
        ).distinct().withColumn("_src", F.lit(flag_name))

    stacked = (
        source(persons, F.col("CivicNo"), "in_roster")
        .unionByName(source(admin_rows, F.col("personnummer"), "in_admin"))
        .unionByName(source(events, F.col("elev.person.personnummer"), "in_admissions"))
    )
    flags = ["in_roster", "in_admin", "in_admissions"]
    grouped = stacked.groupBy("national_id").agg(
        *[F.max(F.when(F.col("_src") == f, 1).otherwise(0)).alias(f) for f in flags]
    )
    return grouped.select("national_id", *flags, (F.col("in_roster") + F.col("in_admin") + F.col("in_admissions")).alias("sources"))
