"""Properties: the cleaners never raise under ANSI mode, whatever text they are given."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchsheet.functions import text as tx
from matchsheet.plans.squads import clean_name

# Text made of the characters page cells actually mix: digits, letters with accents, brackets,
# dashes, no-break spaces, signs and punctuation, plus anything else Unicode offers.
PIECES = st.sampled_from(["0", "7", "12", "1904", "March", "July", "aged", "(", ")", "[a]", "[7]", "–", "—", "−",
                          "-", "+", " ", " ", ",", ".", "*", "?", ":", "w/o", "a.e.t.", "g.g.", "Ref:",
                          "Attendance:", "(H)", "(c)", "Dé", "Van Der", "Ł", "ß", "ﬁ"])
TEXT = st.one_of(st.none(), st.lists(st.one_of(PIECES, st.text(max_size=3)), max_size=12).map("".join))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(TEXT, min_size=1, max_size=40))
def test_cleaners_never_raise(spark, values):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame([(v, [v, v]) for v in values], "v string, rows array<string>")
    no = F.lit(False)
    out = df.select(
        tx.birth_date("v"), tx.birth_age("v"), tx.match_date("v"), tx.caps_count("v"), tx.goal_difference("v"),
        tx.attendance_count("v", no), tx.home_goals("v"), tx.away_goals("v"), tx.is_walkover("v"),
        tx.shootout_runs("rows"), tx.kickoff_time("v", no), tx.referee_name("v", no), tx.team_name("v"),
        tx.is_host("v"), tx.edition_year("v"), tx.edition_host("v"), tx.tournament_key("v"), tx.team_code("v"),
        tx.trimmed_int("v"), tx.is_captain("v"), clean_name(F.col("v")),
        tx.player_key(F.col("v"), F.col("v"), tx.birth_date("v")),
    )
    assert len(out.collect()) == len(values)
