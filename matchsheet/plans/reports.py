"""Reports over cleaned matches, standings and squads: records, rankings, summaries.

Per-team figures explode each match into its two sides and aggregate, which Spark combines on the
map side before shuffling, so a team or competition holding a large share of the matches does not
concentrate work in one task. The top-k ranking keeps only the first rows of each competition in
every map task before the shuffle (a window group limit).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchsheet.plans.matches import card_rows, cleaned_cards, score_fields, scored_cards
from matchsheet.plans.standings import labelled_standings
from matchsheet.sources.tables import Corpus


def match_sides(cards: DataFrame, *keep: str) -> DataFrame:
    """Two rows per match, one per side: team, goals for and against, won, drawn, lost.

    A match of a team against itself counts once.
    """
    home = F.struct(F.col("home_team").alias("team"), F.col("home_score").alias("gf"),
                    F.col("away_score").alias("ga"), F.lit(True).alias("is_home"))
    away = F.struct(F.col("away_team").alias("team"), F.col("away_score").alias("gf"),
                    F.col("home_score").alias("ga"), F.lit(False).alias("is_home"))
    sides = cards.select(*keep, "winner", "home_team", "away_team", F.inline(F.array(home, away)))
    sides = sides.where(F.col("is_home") | (F.col("home_team") != F.col("away_team")))
    won = F.col("winner") == F.col("team")
    drawn = F.col("winner") == "Draw"
    return sides.select(*keep, "team", "gf", "ga", won.alias("won"), drawn.alias("drawn"),
                        (~won & ~drawn).alias("lost"))


def team_edition_records(spark: SparkSession, root: str) -> DataFrame:
    """Each team's matches, wins, draws, losses and goals in every edition; walkovers don't count."""
    sides = match_sides(scored_cards(Corpus(spark, root)).where(~F.col("walkover")), "edition_id")
    return (sides.groupBy("edition_id", "team")
            .agg(F.count(F.lit(1)).alias("played"),
                 F.count_if("won").alias("won"),
                 F.count_if("drawn").alias("drawn"),
                 F.count_if("lost").alias("lost"),
                 F.sum("gf").cast("long").alias("goals_for"),
                 F.sum("ga").cast("long").alias("goals_against")))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """All meetings of each unordered pair of teams across competitions and editions."""
    cards = scored_cards(Corpus(spark, root)).where(F.col("home_team") != F.col("away_team"))
    a = F.least("home_team", "away_team")
    b = F.greatest("home_team", "away_team")
    home_is_a = F.col("home_team") == a
    a_goals = F.when(home_is_a, F.col("home_score")).otherwise(F.col("away_score"))
    b_goals = F.when(home_is_a, F.col("away_score")).otherwise(F.col("home_score"))
    pairs = cards.select(a.alias("team_a"), b.alias("team_b"), "winner", a_goals.alias("ag"), b_goals.alias("bg"))
    return (pairs.groupBy("team_a", "team_b")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_if(F.col("winner") == F.col("team_a")).alias("a_wins"),
                 F.count_if(F.col("winner") == F.col("team_b")).alias("b_wins"),
                 F.count_if(F.col("winner") == "Draw").alias("draws"),
                 F.sum("ag").cast("long").alias("a_goals"),
                 F.sum("bg").cast("long").alias("b_goals")))


def _differs(a: Column, b: Column) -> Column:
    return a.isNull() | b.isNull() | (a != b)


def standings_match_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Standings rows whose wins, draws, losses or goals disagree with that group's matches."""
    corpus = Corpus(spark, root)
    table = (labelled_standings(corpus).where(F.col("group_label").isNotNull())
             .select("edition_id", "group_label", "team", "w", "d", "l", "gf", "ga"))
    cards = cleaned_cards(corpus).where(
        F.col("group_label").isNotNull() & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    sides = match_sides(cards, "edition_id", "group_label")
    tallies = (sides.groupBy("edition_id", "group_label", "team")
               .agg(F.count_if("won").alias("w_cards"), F.count_if("drawn").alias("d_cards"),
                    F.count_if("lost").alias("l_cards"), F.sum("gf").cast("long").alias("gf_cards"),
                    F.sum("ga").cast("long").alias("ga_cards")))
    joined = table.join(tallies, ["edition_id", "group_label", "team"], "left")
    zero = F.lit(0).cast("long")
    out = joined.select(
        "edition_id", "group_label", "team",
        F.col("w").alias("w_table"), F.coalesce("w_cards", zero).alias("w_cards"),
        F.col("d").alias("d_table"), F.coalesce("d_cards", zero).alias("d_cards"),
        F.col("l").alias("l_table"), F.coalesce("l_cards", zero).alias("l_cards"),
        F.col("gf").alias("gf_table"), F.coalesce("gf_cards", zero).alias("gf_cards"),
        F.col("ga").alias("ga_table"), F.coalesce("ga_cards", zero).alias("ga_cards"))
    bad = (_differs(F.col("w_table"), F.col("w_cards")) | _differs(F.col("d_table"), F.col("d_cards"))
           | _differs(F.col("l_table"), F.col("l_cards")) | _differs(F.col("gf_table"), F.col("gf_cards"))
           | _differs(F.col("ga_table"), F.col("ga_cards")))
    return out.where(bad)


TOP_TEAMS = 10


def top_scoring_teams(spark: SparkSession, root: str, k: int = TOP_TEAMS) -> DataFrame:
    """The ``k`` highest-scoring teams of every competition (ties: team name in code-point order)."""
    sides = match_sides(scored_cards(Corpus(spark, root)), "competition")
    goals = sides.groupBy("competition", "team").agg(F.sum("gf").cast("long").alias("goals"))
    rank = F.row_number().over(Window.partitionBy("competition").orderBy(F.col("goals").desc(), F.col("team")))
    return (goals.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("competition", F.col("rank").cast("int").alias("rank"), "team", "goals"))


def attendance_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Matches, reported attendances, mean and greatest attendance per stage."""
    cards = cleaned_cards(Corpus(spark, root))
    reported = F.col("attendance") > 0
    return (cards.groupBy("stage")
            .agg(F.count(F.lit(1)).alias("n_matches"),
                 F.count_if(reported).alias("n_reported"),
                 F.avg(F.when(reported, F.col("attendance"))).alias("avg_attendance"),
                 F.max(F.when(reported, F.col("attendance"))).alias("max_attendance")))


def edition_champions(spark: SparkSession, root: str) -> DataFrame:
    """Champion and runner-up of every edition from its final match (the last ``Final`` card)."""
    corpus = Corpus(spark, root)
    finals = (cleaned_cards(corpus).where(F.col("stage") == "Final")
              .groupBy("edition_id")
              .agg(F.max_by(F.struct("winner", "home_team", "away_team"), F.col("ordinal")).alias("f")))
    winner = F.col("f.winner")
    champion = F.when(winner.isNotNull() & (winner != "Draw"), winner)
    runner_up = F.when(champion.isNotNull(),
                       F.when(champion == F.col("f.home_team"), F.col("f.away_team")).otherwise(F.col("f.home_team")))
    return (corpus.editions.select("edition_id", "competition", "year")
            .join(finals, "edition_id", "left")
            .select("edition_id", "competition", "year", champion.alias("champion"), runner_up.alias("runner_up")))


def competition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Editions, matches, goals and distinct teams of every competition."""
    corpus = Corpus(spark, root)
    # Two rows per match, one for each team; what belongs to the match is counted on the home team's.
    sides = score_fields(card_rows(corpus)).select(
        "competition", F.expr("home_score + away_score").alias("goals"), F.posexplode(F.array("home_team", "away_team")).alias("side", "team"))
    at_home = F.col("side") == 0
    by_team = sides.groupBy("competition", "team").agg(
        F.count_if(at_home).alias("matches"), F.sum(F.when(at_home, F.col("goals"))).alias("goals"))
    played = by_team.groupBy("competition").agg(
        F.sum("matches").alias("n_matches"), F.sum("goals").cast("long").alias("n_goals"), F.count("team").alias("n_teams"))
    eds = corpus.editions.groupBy("competition").agg(F.count(F.lit(1)).alias("n_editions"))
    zero = F.lit(0).cast("long")
    return (eds.join(played, "competition", "left")
            .select("competition", "n_editions", F.coalesce("n_matches", zero).alias("n_matches"),
                    F.coalesce("n_goals", zero).alias("n_goals"), F.coalesce("n_teams", zero).alias("n_teams")))
