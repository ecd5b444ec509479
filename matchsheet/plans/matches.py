"""Match jobs: every match box of each edition's current results page, cleaned and labelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchsheet import presets
from matchsheet.functions import text as tx
from matchsheet.operators.sequence import label_by_runs, position_within, run_bounds
from matchsheet.plans.pages import current_pages
from matchsheet.sources.tables import Corpus

CARD = ["page_id", "card_idx"]


def card_rows(corpus: Corpus, cards: DataFrame | None = None, pages: DataFrame | None = None) -> DataFrame:
    """Match cards of the given results pages (default: current ones), one row per card, with context."""
    cards = corpus.match_cards if cards is None else cards
    pages = current_pages(corpus, "results") if pages is None else pages
    return cards.join(pages, "page_id").dropDuplicates(CARD)


def with_stage_labels(rows: DataFrame, format_runs: DataFrame, order_cols: list[str]) -> DataFrame:
    """Ordinal of each match on its page, its stage (past every run: ``Final``) and its group."""
    stages = run_bounds(format_runs.where(F.col("kind") == "match_stage"), ["format"])
    groups = run_bounds(format_runs.where(F.col("kind") == "match_group"), ["format"])
    out = position_within(rows, ["page_id"], order_cols, "ordinal")
    out = label_by_runs(out, stages, ["format"], "ordinal", "stage", default=F.lit("Final"))
    return label_by_runs(out, groups, ["format"], "ordinal", "group_label")


def winner_of(home: Column, away: Column, hs: Column, as_: Column, hp: Column, ap: Column,
              walkover: Column) -> Column:
    """Goals decide, then the shoot-out; otherwise a draw. Walkovers and missing goals stay open."""
    return (F.when(walkover | hs.isNull() | as_.isNull(), F.lit(None).cast("string"))
            .when(hs > as_, home).when(as_ > hs, away)
            .when(hp > ap, home).when(ap > hp, away)
            .otherwise(F.lit("Draw")))


def score_fields(df: DataFrame) -> DataFrame:
    """Goals, flags, shoot-out, winner and the other per-card fields (built-in expressions only)."""
    walkover = tx.is_walkover(F.col("score"))
    pk_runs = tx.shootout_runs(F.col("goal_rows"))
    penalties = F.size(pk_runs) >= 2
    links = F.coalesce(F.col("location_links"), F.array().cast("array<string>"))
    n_links = F.size(links)
    single_city = F.lit(None).cast("string")
    for year, city in presets.SINGLE_CITY.items():
        single_city = F.when(F.col("year") == year, F.lit(city)).otherwise(single_city)
    out = df.select(
        "*",
        walkover.alias("walkover"),
        tx.home_goals(F.col("score")).alias("home_score"),
        tx.away_goals(F.col("score")).alias("away_score"),
        tx.contains_ci(F.col("score"), "a.e.t.").alias("extra_time"),
        tx.contains_ci(F.col("score"), "g.g.").alias("golden_goal"),
        penalties.alias("penalties"),
        F.when(penalties, F.get(pk_runs, 0).try_cast("int")).alias("home_pks"),
        F.when(penalties, F.get(pk_runs, 1).try_cast("int")).alias("away_pks"),
        tx.utrim(F.col("home")).alias("home_team"),
        tx.utrim(F.col("away")).alias("away_team"),
        tx.referee_name(F.col("referee_text"), walkover).alias("referee"),
        tx.kickoff_time(F.col("time_text"), walkover).alias("kickoff"),
        tx.attendance_count(F.col("attendance_text"), walkover).alias("attendance"),
        F.when(n_links >= 1, tx.utrim(F.get(links, 0))).alias("venue"),
        F.when(n_links >= 2, tx.utrim(F.get(links, 1))).when(n_links == 1, single_city).alias("city"),
        tx.match_date(F.col("date_text")).alias("match_date"),
    )
    return out.withColumn("winner", winner_of(F.col("home_team"), F.col("away_team"), F.col("home_score"),
                                              F.col("away_score"), F.col("home_pks"), F.col("away_pks"),
                                              F.col("walkover")))


def cleaned_cards(corpus: Corpus, cards: DataFrame | None = None, pages: DataFrame | None = None) -> DataFrame:
    """Every cleaned and labelled field of the cards (default: current cards)."""
    rows = card_rows(corpus, cards, pages)
    return score_fields(with_stage_labels(rows, corpus.format_runs, ["card_idx"]))


def scored_cards(corpus: Corpus) -> DataFrame:
    """Cards with both goals known and their score fields; stages and groups aren't labelled."""
    return score_fields(card_rows(corpus)).where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


# ---------------------------------------------------------------------------
# Named jobs
# ---------------------------------------------------------------------------

def match_scores(spark: SparkSession, root: str) -> DataFrame:
    """Home and away goals (exactly two digit runs), extra-time and golden-goal flags."""
    return score_fields(card_rows(Corpus(spark, root))).select(
        *CARD, "home_score", "away_score", "extra_time", "golden_goal")


def shootout_scores(spark: SparkSession, root: str) -> DataFrame:
    """Penalty shoot-out flag and scores from the second goals row."""
    return score_fields(card_rows(Corpus(spark, root))).select(*CARD, "penalties", "home_pks", "away_pks")


def match_winner(spark: SparkSession, root: str) -> DataFrame:
    """Winner of every match from goals, then shoot-out; walkovers left open."""
    return score_fields(card_rows(Corpus(spark, root))).select(
        *CARD, F.col("home_team").alias("home"), F.col("away_team").alias("away"), "winner", "walkover")


def referee_names(spark: SparkSession, root: str) -> DataFrame:
    """Bare referee name of every match."""
    return score_fields(card_rows(Corpus(spark, root))).select(*CARD, "referee")


def kickoff_times(spark: SparkSession, root: str) -> DataFrame:
    """Kick-off clock time ``HH:mm`` of every match, zone dropped."""
    return score_fields(card_rows(Corpus(spark, root))).select(*CARD, "kickoff")


def match_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Attendance of every match as an integer, missing values as zero."""
    return score_fields(card_rows(Corpus(spark, root))).select(*CARD, "attendance")


def venue_and_city(spark: SparkSession, root: str) -> DataFrame:
    """Venue and city of every match from its location links."""
    return score_fields(card_rows(Corpus(spark, root))).select(*CARD, "venue", "city")


def match_dates(spark: SparkSession, root: str) -> DataFrame:
    """Visible match date of every card."""
    return score_fields(card_rows(Corpus(spark, root))).select(*CARD, "match_date")


def match_stage_labels(spark: SparkSession, root: str) -> DataFrame:
    """Ordinal, stage and group of every match by its position on the results page."""
    corpus = Corpus(spark, root)
    return with_stage_labels(card_rows(corpus), corpus.format_runs, ["card_idx"]).select(
        *CARD, "ordinal", "stage", "group_label")


def expected_matches(format_runs: DataFrame) -> DataFrame:
    """Per format, matches expected from its stage runs (an open-ended run counts one)."""
    runs = format_runs.where(F.col("kind") == "match_stage").dropDuplicates(["format", "kind", "seq"])
    return runs.groupBy("format").agg(
        (F.coalesce(F.sum("run_length"), F.lit(0)) + F.count_if(F.col("run_length").isNull()))
        .cast("long").alias("expected"))


def match_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per edition (layout-table years excepted), expected against extracted match cards."""
    corpus = Corpus(spark, root)
    actual = card_rows(corpus).groupBy("edition_id").agg(F.count(F.lit(1)).alias("actual"))
    eds = corpus.editions.where(~F.col("year").isin(*presets.LAYOUT_TABLE_YEARS)).select("edition_id", "format")
    out = (eds.join(expected_matches(corpus.format_runs), "format", "left")
           .join(actual, "edition_id", "left")
           .select("edition_id", F.coalesce("expected", F.lit(0)).cast("long").alias("expected"),
                   F.coalesce("actual", F.lit(0)).cast("long").alias("actual")))
    return out.withColumn("status", F.when(F.col("expected") == F.col("actual"), "ok").otherwise("mismatch"))


def match_date_failures(spark: SparkSession, root: str) -> DataFrame:
    """Editions with match cards whose date could not be parsed."""
    cards = score_fields(card_rows(Corpus(spark, root)))
    return (cards.groupBy("edition_id")
            .agg(F.count_if(F.col("match_date").isNull()).alias("n_failed"),
                 F.count(F.lit(1)).alias("n_cards"))
            .where(F.col("n_failed") > 0))


STAGING_COLUMNS = [
    "page_id", "card_idx", "edition_id", "year", "label", "ordinal", "stage", "group_label",
    "home_team", "away_team", "score", "home_score", "away_score", "extra_time", "golden_goal",
    "penalties", "home_pks", "away_pks", "winner", "walkover", "referee", "venue", "city",
    "attendance", "match_date", "kickoff",
]


def clean_match_cards(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned match staging table: one row per match of current results pages."""
    return cleaned_cards(Corpus(spark, root)).select(*STAGING_COLUMNS)


# A goal's minute, with added time if any, and the notes that may follow it.
GOAL = r"(?:([0-9]+)\+)?([0-9]+)'"
NOTE = r"\([^()]*\)"
OWN_GOAL = r"(?U)'\s*\(o\.g\.\)"
OWN_MARK = "\x01"


def goals_of(cards: DataFrame) -> DataFrame:
    """One row per goal of scored cards: ``goal_idx, scorer, minute, added, team``, in text order."""
    return goals_with_sides(cards).drop("own_goal", "other")


def goals_with_sides(cards: DataFrame) -> DataFrame:
    """One row per goal of scored cards: ``goal_idx, scorer, minute, added, team, own_goal, other``, in text order.

    A minute without a name before it belongs to the scorer before. The home side's goals come first;
    where the goals don't add up to the score, no team is given. ``other`` is the team's opponent.
    """
    marked = F.regexp_replace(F.coalesce(F.get("goal_rows", F.lit(0)), F.lit("")), OWN_GOAL, "'" + OWN_MARK)
    text, goal = F.regexp_replace(marked, NOTE, ""), f"{GOAL}{OWN_MARK}?"
    names = F.transform(F.split(text, goal), lambda s: F.regexp_replace(s, r"(?U)^[\s,]+|[\s,]+$", ""))
    listed = cards.withColumns({"_names": names, "_goals": F.regexp_extract_all(text, F.lit(goal), F.lit(0))})
    goals = listed.select("*", F.posexplode("_goals").alias("goal_idx", "_goal"))
    known = F.filter(F.slice("_names", F.lit(1), F.col("goal_idx") + 1), lambda s: s != "")
    first, second = (F.regexp_extract("_goal", GOAL, k) for k in (1, 2))
    known_side, by_home = F.size("_goals") == F.col("home_score") + F.col("away_score"), F.col("goal_idx") < F.col("home_score")
    side = lambda a, b: F.when(known_side, F.when(by_home, F.col(a)).otherwise(F.col(b)))
    return goals.select("edition_id", *CARD, "goal_idx", F.try_element_at(known, F.lit(-1)).alias("scorer"),
                        F.when(first != "", first).otherwise(second).try_cast("int").alias("minute"),
                        F.when(first != "", second).try_cast("int").alias("added"), side("home_team", "away_team").alias("team"),
                        F.endswith("_goal", F.lit(OWN_MARK)).alias("own_goal"), side("away_team", "home_team").alias("other"))


def goal_events(spark: SparkSession, root: str) -> DataFrame:
    """Every goal of every match played, with scorer, minute and team."""
    return goals_of(score_fields(card_rows(Corpus(spark, root))).where(~F.coalesce("walkover", F.lit(False))))
