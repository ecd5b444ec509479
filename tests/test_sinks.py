"""Sinks: CSV folders with a byte-order mark read back equal; catalog refresh needs consent."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from matchsheet.plans.publish import publish_checked
from matchsheet.plans.star import build_star
from matchsheet.sources.sinks import publish_catalog, read_csv_tables, write_csv_tables
from matchsheet.sources.tables import STAR_SCHEMAS, Corpus


def _tables(spark):
    teams = spark.createDataFrame([("ARL", "Arland, North"), ("BOR", 'Borvia "B"'), ("ŁOD", "Łódź")],
                                  "team_id string, team string")
    players = spark.createDataFrame([("ARL-VALKRENE-19040307", "René de Valk", dt.date(1904, 3, 7), 12),
                                     ("BOR-TIKO-None", "Tiko", None, None)],
                                    "player_id string, player string, birth_date date, caps int")
    return {"team_dim": teams, "player_dim": players}


def test_csv_round_trip_with_byte_order_mark(spark):
    tables = _tables(spark)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = write_csv_tables(tables, root)
    part = sorted(glob.glob(f"{paths['team_dim']}/part-*.csv"))[0]
    with open(part, "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    back = read_csv_tables(spark, root, {n: df.schema for n, df in tables.items()})
    for name, df in tables.items():
        assert back[name].columns == df.columns
        assert sorted(map(tuple, back[name].collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_catalog_refresh_requires_replace(spark):
    tables = _tables(spark)
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/db"
    names = publish_catalog(spark, tables, "sinks_test_db", location=location, replace=True)
    assert names == ["sinks_test_db.team_dim", "sinks_test_db.player_dim"]
    assert spark.table("sinks_test_db.team_dim").count() == 3
    with pytest.raises(ValueError):
        publish_catalog(spark, tables, "sinks_test_db", location=location, replace=False)
    publish_catalog(spark, tables, "sinks_test_db", location=location, replace=True)
    assert spark.table("sinks_test_db.player_dim").count() == 2


def test_csv_keeps_spaces_quotes_breaks_nulls_and_empty_text(spark):
    # Made-up values that a plain CSV reader would alter.
    values = [" GK", "GK ", "", None, "a\nb", "a\r\nb", 'say "x", y', '"', "\\", "\\N", "null", "\t", "#x", ","]
    table = spark.createDataFrame([(i, v, v) for i, v in enumerate(values)], "id int, a string, b string")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_csv_tables({"t": table}, root)
    back = read_csv_tables(spark, root, {"t": "id int, a string, b string"})["t"]
    assert [tuple(r) for r in back.orderBy("id").collect()] == [(i, v, v) for i, v in enumerate(values)]


def test_failed_catalog_write_leaves_the_earlier_tables(spark):
    tables = _tables(spark)
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    publish_catalog(spark, tables, "failed_write_db", location=location)
    broken = tables["player_dim"].withColumn("caps", F.raise_error(F.lit("made-up failure")).cast("int"))
    with pytest.raises(Exception, match="made-up failure"):
        publish_catalog(spark, {"team_dim": tables["team_dim"].limit(1), "player_dim": broken}, "failed_write_db",
                        location=location, replace=True)
    assert spark.table("failed_write_db.team_dim").count() == 3
    assert spark.table("failed_write_db.player_dim").count() == 2


def test_republished_tables_show_new_rows_and_new_columns(spark):
    tables = _tables(spark)
    location = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    publish_catalog(spark, tables, "again_db", location=location)
    assert spark.table("again_db.team_dim").count() == 3
    later = {"team_dim": tables["team_dim"].limit(1), "player_dim": tables["player_dim"].drop("caps")}
    publish_catalog(spark, later, "again_db", location=location, replace=True)
    assert spark.table("again_db.team_dim").count() == 1
    assert spark.table("again_db.player_dim").columns == ["player_id", "player", "birth_date"]
    assert spark.table("again_db.player_dim").count() == 2


def test_publishing_stops_at_a_violation(spark, small_corpus):
    tables = build_star(Corpus(spark, small_corpus))
    tables = {n: t.limit(0) for n, t in tables.items()}
    tables["tournament_dim"] = spark.createDataFrame([(1, "2002A", 2002, "Arland")], STAR_SCHEMAS["tournament_dim"])
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = publish_checked(spark, tables, "gate_db", target).collect()
    assert len(first) == 6 and all(r.published and r.n_violations == 0 for r in first)
    broken = tables | {"tournament_dim": tables["tournament_dim"].union(tables["tournament_dim"])}
    second = {r.table_name: r for r in publish_checked(spark, broken, "gate_db", target).collect()}
    assert not any(r.published for r in second.values())
    assert (second["tournament_dim"].n_rows, second["tournament_dim"].n_violations) == (2, 1)
    assert spark.table("gate_db.tournament_dim").count() == 1
