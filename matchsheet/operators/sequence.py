"""Order-dependent operators: positional labels, fill-down, first row per key, dense ids.

Row order decides labels and keys in this domain, so every operator here takes the ordering
columns explicitly and never relies on partition order. Windows are only partitioned by a page or
a table (bounded by one document); anything keyed more coarsely uses aggregations, which Spark
pre-aggregates on the map side and which therefore tolerate heavily skewed keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from matchsheet.session import reliable_checkpoint


def position_within(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str],
                    name: str) -> DataFrame:
    """Zero-based position of each row within its partition (a page or a table)."""
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("int"))


def fill_down(df: DataFrame, value: Column, partition_cols: Sequence[str], order_cols: Sequence[str],
              name: str) -> DataFrame:
    """Carry the last non-null ``value`` forward within each partition, in order."""
    w = (Window.partitionBy(*partition_cols).orderBy(*order_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.last(value, ignorenulls=True).over(w))


def run_bounds(runs: DataFrame, group_cols: Sequence[str], seq_col: str = "seq",
               length_col: str = "run_length", label_col: str = "label") -> DataFrame:
    """Turn ordered run lengths into half-open ranges ``[lo, hi)`` of positions.

    A null run length is open-ended (``hi`` null); runs after an open-ended run can never apply and
    are dropped. Repeated copies of a run are counted once.
    """
    keys = [*group_cols, seq_col]
    runs = runs.dropDuplicates(keys)
    before = (Window.partitionBy(*group_cols).orderBy(seq_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    length = F.col(length_col)
    return (runs
            .withColumn("lo", F.coalesce(F.sum(length).over(before), F.lit(0)).cast("int"))
            .withColumn("_open_before", F.coalesce(F.max(length.isNull().cast("int")).over(before), F.lit(0)))
            .where(F.col("_open_before") == 0)
            .select(*group_cols, seq_col, F.col(label_col).alias("label"), "lo",
                    (F.col("lo") + length).cast("int").alias("hi")))


def label_by_runs(rows: DataFrame, bounds: DataFrame, on: Sequence[str], position_col: str,
                  name: str, default: Column | None = None) -> DataFrame:
    """Label each row with the run covering its position; rows past every run get ``default``.

    ``bounds`` comes from :func:`run_bounds` and is a small configuration table, so Spark
    broadcasts it by its measured size; the join is an equi-join on ``on`` with a range condition.
    """
    b = bounds.select(*[F.col(c).alias(f"_b_{c}") for c in on], F.col("label").alias("_b_label"),
                      F.col("lo").alias("_b_lo"), F.col("hi").alias("_b_hi"))
    pos = F.col(position_col)
    cond = [rows[c].eqNullSafe(F.col(f"_b_{c}")) for c in on]
    cond.append(pos >= F.col("_b_lo"))
    cond.append(F.col("_b_hi").isNull() | (pos < F.col("_b_hi")))
    joined = rows.join(b, cond, "left")
    label = F.col("_b_label") if default is None else F.coalesce(F.col("_b_label"), default)
    return joined.withColumn(name, label).drop(*[c for c in joined.columns if c.startswith("_b_")])


def keep_first(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
               value_cols: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row that is first by ``order_cols``.

    Implemented as ``min`` over a struct that leads with the ordering columns, an aggregate that is
    combined on the map side, so a key holding a large share of the rows is never gathered into
    one task. Null keys form their own group.
    """
    payload = [c for c in value_cols if c not in keys]
    first = F.min(F.struct(*[F.col(c) for c in order_cols], *[F.col(c).alias(f"_v_{c}") for c in payload]))
    out = df.groupBy(*keys).agg(first.alias("_first"))
    return out.select(*keys, *[F.col(f"_first._v_{c}").alias(c) for c in payload])


def rows_with_repeated_keys(df: DataFrame, keys: Sequence[str], count_name: str = "n",
                            null_safe: bool = True) -> DataFrame:
    """All rows whose key occurs more than once, each with the number of rows of its key.

    Counts come from an aggregate (pre-combined per partition) joined back on the key, rather
    than a window over the key, so a hot key does not land in one task.
    """
    counts = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))
    if not null_safe:
        return df.join(counts, list(keys))
    renamed = counts.select(*[F.col(k).alias(f"_k_{k}") for k in keys], count_name)
    cond = [df[k].eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    return df.join(renamed, cond).drop(*[f"_k_{k}" for k in keys])


def fold_groups(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                fold: Callable[[tuple, Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Go through each group's rows in order with Python state, for steps that depend on the ones before.

    ``fold(key, rows)`` gets the key values and an iterator over the rows (the other columns, as in ``df``)
    and yields rows of ``schema``. Rows are sorted by Spark and read as a stream, so a task holds what
    ``fold`` keeps and no whole group; only a group's own steps follow one another.
    """
    width, batch_rows = len(keys), 5000
    arrow = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = (out for key, group in groupby(rows, key=lambda row: row[:width])
                 for out in fold(key, (row[width:] for row in group)))
        while held := list(islice(found, batch_rows)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)

    dealt = df.select(*keys, *[c for c in df.columns if c not in keys])
    return dealt.repartition(*keys).sortWithinPartitions(*keys, *order_cols).mapInArrow(run, schema)


def dense_ids(df: DataFrame, order_cols: Sequence[str], name: str,
              partitions: int | None = None) -> DataFrame:
    """Add gap-free ids ``0 … n-1`` following ``order_cols`` (which must be unique per row).

    The rows are range-partitioned on the ordering (balanced by sampling, so no single task takes
    a hot key), materialized in the shared checkpoint folder so every later step sees the same
    partition boundaries, and numbered as ``offset of the partition + position inside it``. The
    only global step is a running sum over one row per partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_part", F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part").orderBy(*order_cols)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.row_number().over(local) - 1).cast("long"))
            .drop("_part", "_offset"))
