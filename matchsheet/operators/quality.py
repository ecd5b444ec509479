"""Integrity reports over a set of named tables.

Each report is an ordinary Spark job that returns the violations as rows (an empty result means
the tables are clean), so the checks run where the data lives and can gate a publish step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(tables: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    """Per table, key values that repeat or have a null part, with their row counts.

    ``key_value`` joins the parts with ``|`` and writes null parts as ``NULL``.
    """
    parts = []
    for name, cols in keys.items():
        df = tables[name]
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])
        counted = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
                   .where((F.col("n") > 1) | any_null))
        parts.append(counted.select(F.lit(name).alias("table_name"), text.alias("key_value"), "n"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def foreign_key_violations(tables: dict[str, DataFrame],
                           references: list[tuple[str, str, str, str]]) -> DataFrame:
    """Non-null references whose value is absent from the parent, counted per value.

    References are counted per value before the anti-join (the count is combined on the map
    side), so a value that covers a large share of the fact rows reaches the join as one row.
    """
    parts = []
    for child, column, parent, parent_col in references:
        values = (tables[child].where(F.col(column).isNotNull())
                  .groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n")))
        keys = tables[parent].select(F.col(parent_col).cast("string").alias("value")).distinct()
        missing = values.join(keys, "value", "left_anti")
        parts.append(missing.select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                                    "value", "n"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def not_null_violations(tables: dict[str, DataFrame], required: dict[str, list[str]]) -> DataFrame:
    """Per table and required column, the number of nulls (only columns with at least one)."""
    parts = []
    for name, cols in required.items():
        counts = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in cols])))
        parts.append(stacked.select(F.lit(name).alias("table_name"), "column_name", "n_null")
                     .where(F.col("n_null") > 0))
    return reduce(lambda a, b: a.unionByName(b), parts)


def length_violations(tables: dict[str, DataFrame], limits: dict[str, dict[str, int]]) -> DataFrame:
    """Per table and column, values longer than the declared length: count and longest length."""
    parts = []
    for name, cols in limits.items():
        if not cols:
            continue
        df = tables[name]
        aggs = []
        for c, n in cols.items():
            length = F.length(F.col(c).cast("string"))
            aggs.append(F.count_if(length > n).alias(f"{c}__n"))
            aggs.append(F.max(F.when(length > n, length)).alias(f"{c}__m"))
        counts = df.agg(*aggs)
        stacked = counts.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n_long"),
                     F.col(f"{c}__m").cast("int").alias("max_length")) for c in cols])))
        parts.append(stacked.select(F.lit(name).alias("table_name"), "column_name", "n_long", "max_length")
                     .where(F.col("n_long") > 0))
    return reduce(lambda a, b: a.unionByName(b), parts)
