"""Aggregations shaped for skewed data.

Distinct counts are computed in two levels: first one row per (group,
entity) with its flags (a partial aggregation removes repeats map-side),
then sums per group. A group holding a third of all rows is spread over the
first shuffle by entity, never gathered into one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_counts(
    df: DataFrame,
    by: Sequence[str],
    entity: str,
    conditions: dict[str, Column] | None = None,
    total_name: str | None = "students",
) -> DataFrame:
    """Per group: distinct non-NULL ``entity`` values in total and per condition.

    ``conditions`` maps an output name to a boolean Column; the output counts
    entities having at least one row where it holds. Groups whose entities
    are all NULL still appear, with zero counts.
    """
    conditions = conditions or {}
    per_entity = df.groupBy(*by, entity).agg(
        *[F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0))).alias(name) for name, cond in conditions.items()]
        or [F.lit(1).alias("_one")]
    )
    counted = F.col(entity).isNotNull()
    aggs = []
    if total_name:
        aggs.append(F.count(F.when(counted, F.lit(1))).alias(total_name))
    aggs += [F.count(F.when(counted & (F.col(name) == 1), F.lit(1))).alias(name) for name in conditions]
    return per_entity.groupBy(*by).agg(*aggs)


def sorted_string_list(values: Column, separator: str = ", ") -> Column:
    """Join the non-NULL elements of a list in ascending binary order; NULL when none."""
    kept = F.array_sort(F.filter(values, lambda x: x.isNotNull()))
    return F.when(F.size(kept) > 0, F.array_join(kept, separator))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))
