"""Value cases of the column cleaners, each evaluated by Spark on a small DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchsheet.functions import text as tx
from matchsheet.functions.accents import strip_accents, strip_accents_text
from matchsheet.plans.matches import winner_of
from matchsheet.plans.squads import clean_name

NBSP = " "


def _values(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_birth_date_and_age(spark):
    raw = [f"7{NBSP}March 1904 (aged 26)", "March 7, 1904 (age 26)", "1904", "Unknown", "uNKNOWN (aged 3)",
           "31 February 1904 (aged 26)", "  7 March 1904 (ages 26)  ", "", None]
    assert _values(spark, raw, tx.birth_date) == [
        dt.date(1904, 3, 7), dt.date(1904, 3, 7), dt.date(1904, 1, 1), None, None, None, dt.date(1904, 3, 7),
        None, None]
    assert _values(spark, raw, tx.birth_age) == [26, 26, None, None, None, 26, 26, None, None]


def test_match_date_ignores_hidden_iso_copy(spark):
    raw = [f"9{NBSP}July 1998(1998-07-09)", "9 July 1998", "TBD", "1 January 2000(1999-12-31)", None]
    assert _values(spark, raw, tx.match_date) == [
        dt.date(1998, 7, 9), dt.date(1998, 7, 9), None, dt.date(2000, 1, 1), None]


def test_player_name_cleaning(spark):
    raw = ["René De Valk (c)", "J. Van Der Mol*[b]", "Dé Lima", "Łuk Sørby", f"Ann{NBSP} Berg (CAPTAIN)",
           "Deborah Dean", None]
    assert _values(spark, raw, clean_name) == [
        "Rene de Valk", "J Van der Mol", "De Lima", "Łuk Sørby", "Ann Berg", "Deborah Dean", None]
    assert _values(spark, raw, tx.is_captain) == [True, False, False, False, True, False, False]


def test_strip_accents_keeps_letters_without_decomposition():
    assert strip_accents_text("Łódź ø đ ß é ñ") == "Łodz ø đ ß e n"
    assert strip_accents_text(None) is None


def test_strip_accents_udf_passes_null(spark):
    assert _values(spark, ["Müller", None, "Ångström"], strip_accents) == ["Muller", None, "Angstrom"]


def test_caps_count(spark):
    raw = ["12*", "12.0", "12[a]", "?", "-", None, "", "12[10]", " 7 "]
    assert _values(spark, raw, tx.caps_count) == [12, 12, 12, 0, 0, 0, 0, None, 7]


def test_goal_difference(spark):
    raw = ["+4", "−4", "-4", "–3", "0", "", None]
    assert _values(spark, raw, tx.goal_difference) == [4, -4, -4, -3, 0, 0, 0]


def test_attendance(spark):
    df = spark.createDataFrame([("Attendance: 41,300[7]", False), (None, False), ("Attendance: 9 000", False),
                                ("Attendance: 5,000", True)], "v string, wo boolean")
    got = [r[0] for r in df.select(tx.attendance_count(F.col("v"), F.col("wo"))).collect()]
    assert got == [41300, 0, 9000, 0]


def test_scores_and_flags(spark):
    raw = ["2–1 (a.e.t./g.g.)", "w/o", "W/O", "2–1[3]", "10–2", "0–0", None]
    assert _values(spark, raw, tx.home_goals) == [2, None, None, None, 10, 0, None]
    assert _values(spark, raw, tx.away_goals) == [1, None, None, None, 2, 0, None]
    assert _values(spark, raw, tx.is_walkover) == [False, True, True, False, False, False, False]


def test_shootout_runs(spark):
    df = spark.createDataFrame([(["Valk 12'", "Valk4–3Tiko"],), (["Valk 12'"],), ([],)], "g array<string>")
    got = [r[0] for r in df.select(tx.shootout_runs(F.col("g"))).collect()]
    assert got == [["4", "3"], [], []]


def test_referee_name(spark):
    df = spark.createDataFrame([("Referee: Jo Marsh (Corvia)", False), ("ref:Jo Marsh (A) x (B)", False),
                                ("Ref: Jo Marsh", False), ("Referee: Jo Marsh (Corvia)", True), (None, False)],
                               "v string, wo boolean")
    got = [r[0] for r in df.select(tx.referee_name(F.col("v"), F.col("wo"))).collect()]
    assert got == ["Jo Marsh", "Jo Marsh", "Jo Marsh", None, None]


def test_kickoff_time(spark):
    df = spark.createDataFrame([("21:00 CEST", False), (f"9:30{NBSP}UTC", False), ("21:00 CEST", True),
                                (None, False), ("TBD", False)], "v string, wo boolean")
    got = [r[0] for r in df.select(tx.kickoff_time(F.col("v"), F.col("wo"))).collect()]
    assert got == ["21:00", "09:30", None, None, None]


def test_edition_label_parts(spark):
    row = spark.createDataFrame([("East Arland 1974",), ("Arland/Borvia 2002",)], "v string").select(
        tx.tournament_key(F.col("v")), tx.edition_year(F.col("v")), tx.edition_host(F.col("v"))).collect()
    assert [tuple(r) for r in row] == [("EAS-74", 1974, "East Arland"), ("ARL-02", 2002, "Arland/Borvia")]


def test_player_key(spark):
    df = spark.createDataFrame([("Arland", "Rene de Valk", dt.date(1904, 3, 7)), ("Borvia", "Tiko", None)],
                               "c string, p string, b date")
    got = [r[0] for r in df.select(tx.player_key(F.col("c"), F.col("p"), F.col("b"))).collect()]
    assert got == ["ARL-VALKRENE-19040307", "BOR-TIKO-None"]


def test_team_code_and_name(spark):
    assert _values(spark, ["France", "FR Yugoslavia"], tx.team_code) == ["FRA", "FR "]
    assert _values(spark, [f"Arland (H)", f"Borvia{NBSP}", " (C) "], tx.team_name) == ["Arland", "Borvia", None]


def test_standings_headers(spark):
    df = spark.createDataFrame([(["Pos", "Teamvte", "GD[1]", "Qualification", "Final result"],)], "h array<string>")
    assert df.select(tx.normalized_headers(F.col("h"))).first()[0] == ["Pos", "Team", "GD", "Result", "Result"]


def test_winner_rules(spark):
    rows = [("A", "B", 10, 2, None, None, False), ("A", "B", 1, 1, 3, 4, False), ("A", "B", 0, 0, None, None, False),
            ("A", "B", None, None, None, None, True), ("A", "B", None, None, None, None, False)]
    df = spark.createDataFrame(rows, "h string, a string, hs int, as_ int, hp int, ap int, wo boolean")
    got = [r[0] for r in df.select(winner_of(F.col("h"), F.col("a"), F.col("hs"), F.col("as_"), F.col("hp"),
                                             F.col("ap"), F.col("wo"))).collect()]
    assert got == ["A", "B", "Draw", None, None]
