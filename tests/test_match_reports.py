"""Goals, name pairs and fact comparisons on small made-up rows with stated results."""

from __future__ import annotations

import datetime as dt

from matchsheet.plans.from_pages import count_differences
from matchsheet.plans.matches import goals_of
from matchsheet.plans.squads import alias_candidates

CARD = ("edition_id int, page_id int, card_idx int, goal_rows array<string>, home_team string, away_team string, "
        "home_score int, away_score int")


def test_goals_name_scorer_minute_and_team(spark):
    cards = spark.createDataFrame([
        (1, 1, 0, ["Tiko 8' (pen.), 45+2'Renard 90'"], "A", "B", 2, 1),
        (1, 1, 1, ["Tiko 8'"], "A", "B", 2, 1),
        (1, 1, 2, [""], "A", "B", 0, 0),
        (1, 1, 3, None, "A", "B", None, None),
        (1, 1, 4, ["12'"], "A", "B", 0, 1),
    ], CARD)
    got = [tuple(r)[2:] for r in goals_of(cards).orderBy("card_idx", "goal_idx").collect()]
    assert got == [(0, 0, "Tiko", 8, None, "A"), (0, 1, "Tiko", 45, 2, "A"), (0, 2, "Renard", 90, None, "B"),
                   (1, 0, "Tiko", 8, None, None), (4, 0, None, 12, None, "B")]


def test_names_pair_by_first_or_last_word(spark):
    day, other = dt.date(1980, 1, 2), dt.date(1981, 1, 2)
    rows = [("Arland", day, "Jon Tiko", 1), ("Arland", day, "Jonny Tiko", 2), ("Arland", day, "jon Tikko", 1),
            ("Arland", other, "J Tiko", 1), ("Borvia", day, "K Tiko", 1), ("Arland", None, "L Tiko", 1), ("Arland", day, "Jon Tiko", 3)]
    squads = spark.createDataFrame(rows, "country string, birth_date date, player string, edition_id int")
    got = sorted(tuple(r)[2:] for r in alias_candidates(squads).collect())
    assert got == [("Jon Tiko", "Jonny Tiko", 2, 1, False), ("Jon Tiko", "jon Tikko", 2, 1, True)]


def test_name_pairs_of_odd_rows_come_from_one_pass_over_the_squads(spark, capsys):
    day = dt.date(1980, 1, 2)
    rows = [("Arland", day, "Tiko", 1), ("Arland", day, "Tiko", 1), ("Arland", day, "Jon Tiko", 1), ("Arland", day, "Tiko Jon", 2),
            ("Arland", day, " ", 1), ("Arland", day, "  ", 1), ("Arland", day, "", 1), ("Arland", day, None, 1), (None, day, "Tiko", 1),
            (None, day, "Jon Tiko", 1), ("Borvia", day, "Al Tiko", None), ("Borvia", day, "Al  Tiko", None)]
    pairs = alias_candidates(spark.createDataFrame(rows, "country string, birth_date date, player string, edition_id int"))
    pairs.explain()
    assert "ExistingRDD" not in capsys.readouterr().out
    assert sorted(map(tuple, pairs.collect())) == [
        ("Arland", day, "Jon Tiko", "Tiko", 1, 1, True), ("Arland", day, "Tiko", "Tiko Jon", 1, 1, False),
        ("Borvia", day, "Al  Tiko", "Al Tiko", 0, 0, False)]


def test_differences_pair_equal_rows_one_to_one(spark):
    make = lambda rows: spark.createDataFrame(rows, "edition_id int, player string")
    got = count_differences(make([(1, "a"), (1, "a"), (1, None), (2, "b")]), make([(1, "a"), (1, None), (3, "c")]), "roster")
    assert sorted(map(tuple, got.collect())) == [("roster", 1, 3, 2, 1, 0, "mismatch"), ("roster", 2, 1, 0, 1, 0, "mismatch"),
                                                 ("roster", 3, 0, 1, 0, 1, "mismatch")]
