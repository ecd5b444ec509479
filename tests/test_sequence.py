"""Order-dependent operators: run labels, fill-down, first row per key, repeated keys, dense ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchsheet.operators.sequence import (
    dense_ids, fill_down, keep_first, label_by_runs, position_within, rows_with_repeated_keys, run_bounds,
)


def test_runs_label_rows_and_leave_the_rest_unlabelled(spark):
    runs = spark.createDataFrame([("F", 1, "A", 2), ("F", 2, "B", 1), ("F", 2, "B", 1)],
                                 "format string, seq int, label string, run_length int")
    rows = spark.createDataFrame([("F", i) for i in range(4)], "format string, pos int")
    out = label_by_runs(rows, run_bounds(runs, ["format"]), ["format"], "pos", "lab").orderBy("pos")
    assert [r.lab for r in out.collect()] == ["A", "A", "B", None]


def test_open_ended_run_covers_the_tail_and_hides_later_runs(spark):
    runs = spark.createDataFrame([("F", 1, "Group", 3), ("F", 2, "Knockout", None), ("F", 3, "Never", 2)],
                                 "format string, seq int, label string, run_length int")
    rows = spark.createDataFrame([("F", i) for i in range(6)], "format string, pos int")
    out = label_by_runs(rows, run_bounds(runs, ["format"]), ["format"], "pos", "lab", default=F.lit("Final"))
    assert [r.lab for r in out.orderBy("pos").collect()] == ["Group"] * 3 + ["Knockout"] * 3


def test_fill_down_stays_within_its_partition(spark):
    rows = [(1, 0, "d1"), (1, 1, None), (1, 2, None), (1, 3, "d2"), (1, 4, None), (2, 0, None), (2, 1, "e1")]
    df = spark.createDataFrame(rows, "page long, idx int, d string").repartition(3)
    out = fill_down(df, F.col("d"), ["page"], ["idx"], "filled").orderBy("page", "idx").collect()
    assert [r.filled for r in out] == ["d1", "d1", "d1", "d2", "d2", None, "e1"]


def test_position_within_is_zero_based(spark):
    df = spark.createDataFrame([(1, 30), (1, 10), (2, 5)], "page long, card int")
    out = position_within(df, ["page"], ["card"], "ordinal").orderBy("page", "card").collect()
    assert [r.ordinal for r in out] == [0, 1, 0]


def test_keep_first_takes_the_earliest_row_and_groups_null_keys(spark):
    rows = [("Rene", None, 1934, "Borvia"), ("Rene", None, 1930, "Arland"), ("Ann", "1900-01-01", 1950, "Corvia")]
    df = spark.createDataFrame(rows, "name string, born string, year int, country string")
    out = keep_first(df, ["name", "born"], ["year"], ["country"]).orderBy("name").collect()
    assert [(r.name, r.born, r.country) for r in out] == [("Ann", "1900-01-01", "Corvia"), ("Rene", None, "Arland")]


def test_repeated_keys_return_every_copy(spark):
    df = spark.createDataFrame([(k,) for k in ["a", "a", "a", "b", "c", "c", None, None]], "k string")
    out = rows_with_repeated_keys(df, ["k"], "n").collect()
    assert sorted((r.k or "", r.n) for r in out) == [("", 2), ("", 2), ("a", 3), ("a", 3), ("a", 3), ("c", 2), ("c", 2)]


def test_dense_ids_are_gap_free_in_order_whatever_the_partitioning(spark):
    n = 1000
    df = spark.range(n).select((F.col("id") % 7).alias("year"), (F.col("id") * 13 % 1009).alias("ord"))
    for parts in (1, 5, 17):
        ided = dense_ids(df.repartition(parts), ["year", "ord"], "rid", partitions=parts)
        rows = ided.orderBy("rid").collect()
        assert [r.rid for r in rows] == list(range(n))
        keys = [(r.year, r.ord) for r in rows]
        assert keys == sorted(keys)
