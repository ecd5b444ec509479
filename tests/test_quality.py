"""Integrity reports find each planted fault and report nothing on clean tables."""

from __future__ import annotations

from matchsheet.operators.quality import (
    foreign_key_violations, length_violations, not_null_violations, primary_key_violations,
)


def _tables(spark):
    dim = spark.createDataFrame([("ARL", "Arland"), ("BOR", "Borvia"), ("BOR", "Borvia again"), (None, "Nowhere")],
                                "team_id string, team string")
    fact = spark.createDataFrame([(1, "ARL", "A"), (2, "ZZZ", "B"), (3, None, None), (3, "ZZZ", "toolong")],
                                 "match_id int, team_id string, stage string")
    return {"team_dim": dim, "match_fact": fact}


def test_primary_key_report_lists_repeated_and_null_keys(spark):
    got = primary_key_violations(_tables(spark), {"team_dim": ["team_id"], "match_fact": ["match_id"]}).collect()
    assert sorted((r.table_name, r.key_value, r.n) for r in got) == [
        ("match_fact", "3", 2), ("team_dim", "BOR", 2), ("team_dim", "NULL", 1)]


def test_foreign_key_report_counts_orphans_and_allows_nulls(spark):
    got = foreign_key_violations(_tables(spark), [("match_fact", "team_id", "team_dim", "team_id")]).collect()
    assert [(r.table_name, r.column_name, r.value, r.n) for r in got] == [("match_fact", "team_id", "ZZZ", 2)]


def test_not_null_report_counts_nulls_per_required_column(spark):
    got = not_null_violations(_tables(spark), {"match_fact": ["match_id", "team_id", "stage"]}).collect()
    assert sorted((r.column_name, r.n_null) for r in got) == [("stage", 1), ("team_id", 1)]


def test_length_report_gives_count_and_longest(spark):
    got = length_violations(_tables(spark), {"match_fact": {"stage": 3, "team_id": 3}}).collect()
    assert [(r.column_name, r.n_long, r.max_length) for r in got] == [("stage", 1, 7)]


def test_clean_tables_have_no_violations(spark):
    dim = spark.createDataFrame([("ARL", "Arland")], "team_id string, team string")
    fact = spark.createDataFrame([(1, "ARL")], "match_id int, team_id string")
    tables = {"team_dim": dim, "match_fact": fact}
    assert primary_key_violations(tables, {"team_dim": ["team_id"], "match_fact": ["match_id"]}).count() == 0
    assert foreign_key_violations(tables, [("match_fact", "team_id", "team_dim", "team_id")]).count() == 0
