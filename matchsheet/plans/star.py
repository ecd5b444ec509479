"""The star schema: tournament, team and player dimensions; roster, match and group facts.

Dimensions are small compared with the facts but grow with the corpus, so they are joined as
plain (left) joins: AQE measures each materialized dimension and broadcasts it only when it is
under the runtime broadcast threshold, otherwise the join stays a sort-merge join. The player key
is matched null-safely on (name, birth date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchsheet import presets
from matchsheet.functions import text as tx
from matchsheet.operators.quality import (
    foreign_key_violations as fk_report,
    length_violations as length_report,
    not_null_violations as not_null_report,
    primary_key_violations as pk_report,
)
from matchsheet.operators.sequence import dense_ids, keep_first, rows_with_repeated_keys
from matchsheet.plans.matches import cleaned_cards
from matchsheet.plans.squads import cleaned_squads
from matchsheet.plans.standings import cleaned_standings
from matchsheet.session import materialize
from matchsheet.sources.tables import Corpus

STAR_TABLES = ("tournament_dim", "team_dim", "player_dim", "roster_fact", "match_fact", "group_fact")

PRIMARY_KEYS = {
    "tournament_dim": ["tournament_id"],
    "team_dim": ["team_id"],
    "player_dim": ["player_id"],
    "roster_fact": ["player_id", "tournament_id"],
    "match_fact": ["match_id"],
    "group_fact": ["group_id"],
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("roster_fact", "player_id", "player_dim", "player_id"),
    ("roster_fact", "tournament_id", "tournament_dim", "tournament_id"),
    ("roster_fact", "team_id", "team_dim", "team_id"),
    ("match_fact", "tournament_id", "tournament_dim", "tournament_id"),
    ("match_fact", "home_team_id", "team_dim", "team_id"),
    ("match_fact", "away_team_id", "team_dim", "team_id"),
    ("match_fact", "winner_id", "team_dim", "team_id"),
    ("group_fact", "team_id", "team_dim", "team_id"),
    ("group_fact", "tournament_id", "tournament_dim", "tournament_id"),
]

REQUIRED = {
    "tournament_dim": ["year", "host"],
    "team_dim": ["team"],
    "player_dim": ["player", "country"],
    "roster_fact": ["player", "country", "shirt_no", "position", "captain", "club", "caps"],
    "match_fact": ["tournament_id", "stage", "home", "away"],
    "group_fact": ["group_label", "gs_round", "pos", "team", "pld", "w", "d", "l", "gf", "ga", "gd", "pts",
                   "category"],
}

# Declared character lengths of the published columns.
LENGTH_LIMITS = {"tournament_id": 6, "team_id": 4, "team": 30, "home": 30, "away": 30, "country": 30,
                 "player_id": 30, "player": 100, "club": 100, "shirt_no": 3, "position": 2, "host": 20,
                 "stage": 20, "category": 50, "gs_round": 1}
GROUP_LABEL_LIMITS = {"match_fact": 10, "group_fact": 5}


def length_limits(tables: dict[str, DataFrame]) -> dict[str, dict[str, int]]:
    limits: dict[str, dict[str, int]] = {}
    for name, df in tables.items():
        cols = {c: n for c, n in LENGTH_LIMITS.items() if c in df.columns}
        if name in GROUP_LABEL_LIMITS and "group_label" in df.columns:
            cols["group_label"] = GROUP_LABEL_LIMITS[name]
        limits[name] = cols
    return limits


# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------

def build_tournament_dim(editions: DataFrame) -> DataFrame:
    """One row per edition: short key, year and host derived from the label."""
    return editions.select(
        "edition_id",
        tx.tournament_key(F.col("label")).alias("tournament_id"),
        tx.edition_year(F.col("label")).alias("year"),
        tx.edition_host(F.col("label")).alias("host"),
    )


def build_team_dim(standings: DataFrame, team_codes: DataFrame, more: DataFrame | None = None) -> DataFrame:
    """Distinct standings team names with their codes, plus the member for drawn matches.

    ``more`` adds the names of its column ``team``: those of teams that no standings row may hold.
    """
    teams = standings.where(F.col("team").isNotNull()).select("team").distinct()
    if more is not None:
        teams = teams.unionByName(more.where("team <> ''").select("team").distinct())
    # A row that Spark makes itself: one from a Python list would start a second set of Python workers.
    draw = standings.sparkSession.range(1).select(F.lit(presets.DRAW_TEAM).alias("team"))
    teams = teams.unionByName(draw).distinct()
    codes = team_codes.select(F.col("team").alias("_code_team"), F.col("code"))
    out = teams.join(codes, teams["team"] == codes["_code_team"], "left")
    team_id = F.when(F.col("team") == presets.DRAW_TEAM, F.lit(presets.DRAW_CODE)).otherwise(
        F.coalesce(F.col("code"), tx.team_code(F.col("team"))))
    return out.select("team", team_id.alias("team_id"), (F.length("team") < 2).alias("junk"))


def build_player_dim(squads: DataFrame) -> DataFrame:
    """One row per (cleaned name, birth date), from the earliest appearance; null dates group."""
    rows = squads.where(F.col("player").isNotNull())
    first = keep_first(rows, ["player", "birth_date"], ["year", "edition_id", "table_idx", "row_idx"],
                       ["country"])
    return first.select(tx.player_key(F.col("country"), F.col("player"), F.col("birth_date")).alias("player_id"),
                        "player", "country", "birth_date")


# ---------------------------------------------------------------------------
# Facts
# ---------------------------------------------------------------------------

def _lookup(dim: DataFrame, key: str, value: str, alias_key: str, alias_value: str) -> DataFrame:
    """A derived dimension as a join side; AQE broadcasts it only if its runtime size is small."""
    return dim.select(F.col(key).alias(alias_key), F.col(value).alias(alias_value))


def build_roster_fact(squads: DataFrame, player_dim: DataFrame, tournament_dim: DataFrame,
                      team_dim: DataFrame) -> DataFrame:
    """Each player in each edition, keyed; teammates sharing a key keep their first row."""
    players = player_dim.select(F.col("player").alias("_p"), F.col("birth_date").alias("_b"), "player_id")
    keyed = squads.join(players, (squads["player"].eqNullSafe(players["_p"]))
                        & (squads["birth_date"].eqNullSafe(players["_b"])), "left").drop("_p", "_b")
    tourn = _lookup(tournament_dim, "edition_id", "tournament_id", "_e", "tournament_id")
    keyed = keyed.join(tourn, keyed["edition_id"] == tourn["_e"], "left").drop("_e")
    teams = _lookup(team_dim, "team", "team_id", "_t", "team_id")
    keyed = keyed.join(teams, keyed["country"] == teams["_t"], "left").drop("_t")
    cols = ["tournament_id", "team_id", "player", "country", "shirt_no", "position", "captain", "club",
            "caps", "birth_date", "age", "goals"]
    first = keep_first(keyed, ["player_id", "edition_id"], ["table_idx", "row_idx"], cols)
    return first.select("player_id", "edition_id", *cols)


def build_match_fact(cards: DataFrame, tournament_dim: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Matches with dense ids (edition year, edition id, ordinal) and tournament and team keys."""
    base = cards.select("edition_id", "year", "ordinal", "stage", "group_label",
                        F.col("home_team").alias("home"), F.col("away_team").alias("away"),
                        "home_score", "away_score", "winner", "walkover", "match_date")
    ided = dense_ids(base, ["year", "edition_id", "ordinal"], "match_id")
    tourn = _lookup(tournament_dim, "edition_id", "tournament_id", "_e", "tournament_id")
    out = ided.join(tourn, ided["edition_id"] == tourn["_e"], "left").drop("_e")
    for role in ("home", "away"):
        teams = _lookup(team_dim, "team", "team_id", f"_{role}_t", f"{role}_tid")
        out = out.join(teams, out[role] == teams[f"_{role}_t"], "left").drop(f"_{role}_t")
    drawn = (F.col("winner") == "Draw") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    winner_id = (F.when(drawn, F.lit(presets.DRAW_CODE)).when(F.col("winner") == F.col("home"), F.col("home_tid"))
                 .when(F.col("winner") == F.col("away"), F.col("away_tid")))
    return out.select(
        "match_id", "edition_id", "tournament_id", "stage", "group_label", "home", "away",
        F.col("home_tid").alias("home_team_id"), F.col("away_tid").alias("away_team_id"),
        "home_score", "away_score", "winner", winner_id.alias("winner_id"), "match_date")


def with_standings(standings: DataFrame) -> DataFrame:
    """Standings rows of editions that have group standings (not 1934 or 1938)."""
    return standings.where(~F.col("year").isin(*presets.NO_STANDINGS_YEARS))


def build_group_fact(standings: DataFrame, tournament_dim: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Standings rows with dense ids (edition year, edition id, table, row) and keys."""
    ided = dense_ids(standings, ["year", "edition_id", "table_idx", "row_idx"], "group_id")
    tourn = _lookup(tournament_dim, "edition_id", "tournament_id", "_e", "tournament_id")
    out = ided.join(tourn, ided["edition_id"] == tourn["_e"], "left").drop("_e")
    teams = _lookup(team_dim, "team", "team_id", "_t", "team_id")
    out = out.join(teams, out["team"] == teams["_t"], "left").drop("_t")
    return out.select("group_id", "edition_id", "tournament_id", "team_id", "team", "group_label", "gs_round",
                      "pos", "pld", "w", "d", "l", "gf", "ga", "gd", "pts", "category")


def build_star(corpus: Corpus, squads: DataFrame | None = None, standings: DataFrame | None = None,
               cards: DataFrame | None = None, all_teams: bool = False) -> dict[str, DataFrame]:
    """All six star tables, built once and in dependency order.

    The three cleaned staging tables (computed from the corpus by default) are written once to the
    shared checkpoint folder, because each feeds a dimension and a fact; each dimension is written
    before the facts that join it, and each fact is written too, so integrity reports and sinks
    that read a table several times read files instead of rebuilding the whole plan per use. With
    ``all_teams`` the team dimension also gets squad countries and match sides without a standings row.
    """
    squads = materialize(cleaned_squads(corpus) if squads is None else squads, "roster-staging")
    standings = materialize(cleaned_standings(corpus) if standings is None else standings, "standings-staging")
    cards = materialize(cleaned_cards(corpus) if cards is None else cards, "match-staging")
    tournament = materialize(build_tournament_dim(corpus.editions), "tournament_dim")
    more = None
    if all_teams:
        more = (squads.select(F.col("country").alias("team")).union(cards.select("home_team"))
                .union(cards.select("away_team")))
    team = materialize(build_team_dim(standings, corpus.team_codes, more), "team_dim")
    player = materialize(build_player_dim(squads), "player_dim")
    return {
        "tournament_dim": tournament,
        "team_dim": team,
        "player_dim": player,
        "roster_fact": materialize(build_roster_fact(squads, player, tournament, team), "roster_fact"),
        "match_fact": materialize(build_match_fact(cards, tournament, team), "match_fact"),
        "group_fact": materialize(build_group_fact(with_standings(standings), tournament, team), "group_fact"),
    }


def star_integrity(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four integrity reports of a set of star tables."""
    return {
        "primary_key_violations": pk_report(tables, PRIMARY_KEYS),
        "foreign_key_violations": fk_report(tables, FOREIGN_KEYS),
        "not_null_violations": not_null_report(tables, REQUIRED),
        "length_violations": length_report(tables, length_limits(tables)),
    }


# ---------------------------------------------------------------------------
# Named jobs
# ---------------------------------------------------------------------------

def tournament_dim(spark: SparkSession, root: str) -> DataFrame:
    """Tournament dimension: short key, year and host of every edition."""
    return build_tournament_dim(Corpus(spark, root).editions)


def team_dim(spark: SparkSession, root: str) -> DataFrame:
    """Team dimension: a code per standings team name, overrides applied, draw member added."""
    corpus = Corpus(spark, root)
    return build_team_dim(cleaned_standings(corpus), corpus.team_codes)


def junk_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Standings team names shorter than two characters, with their codes.

    Such names are almost always extraction debris (a stray mark left in the team cell). They are
    reported for review and kept in the team dimension, so keys stay stable between runs.
    """
    corpus = Corpus(spark, root)
    teams = build_team_dim(cleaned_standings(corpus), corpus.team_codes)
    return teams.where(F.col("junk")).select("team", "team_id")


def player_dim(spark: SparkSession, root: str) -> DataFrame:
    """Player dimension: one row per cleaned name and birth date, from the earliest appearance."""
    return build_player_dim(cleaned_squads(Corpus(spark, root)))


def player_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """How many player keys more than one player shares, and how many players carry them."""
    dim = build_player_dim(cleaned_squads(Corpus(spark, root)))
    shared = dim.groupBy("player_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return shared.agg(F.count(F.lit(1)).alias("n_keys"),
                      F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"))


def duplicate_player_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every player whose key is shared with another player, with the size of the key's group."""
    dim = build_player_dim(cleaned_squads(Corpus(spark, root)))
    return rows_with_repeated_keys(dim, ["player_id"], "n").select("player_id", "player", "birth_date",
                                                                  "country", "n")


def roster_fact(spark: SparkSession, root: str) -> DataFrame:
    """Roster fact: each player in each edition with team, keys and cleaned squad fields."""
    corpus = Corpus(spark, root)
    squads = materialize(cleaned_squads(corpus), "roster-staging")
    return build_roster_fact(squads, build_player_dim(squads), build_tournament_dim(corpus.editions),
                             build_team_dim(cleaned_standings(corpus), corpus.team_codes))


def match_fact(spark: SparkSession, root: str) -> DataFrame:
    """Match fact with dense ids and tournament and team keys for home, away and winner."""
    corpus = Corpus(spark, root)
    teams = materialize(build_team_dim(cleaned_standings(corpus), corpus.team_codes), "team_dim")
    return build_match_fact(cleaned_cards(corpus), build_tournament_dim(corpus.editions), teams)


def group_fact(spark: SparkSession, root: str) -> DataFrame:
    """Group standings fact with dense ids, tournament key and team key."""
    corpus = Corpus(spark, root)
    standings = materialize(cleaned_standings(corpus), "standings-staging")
    return build_group_fact(with_standings(standings), build_tournament_dim(corpus.editions),
                            build_team_dim(standings, corpus.team_codes))


def table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name, row count and column count."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_schema_tables(spark: SparkSession, root: str) -> DataFrame:
    """Build all six star tables at once; returns one summary row per table."""
    return table_summary(build_star(Corpus(spark, root)))


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or null primary keys in the six star tables."""
    return pk_report(build_star(Corpus(spark, root)), PRIMARY_KEYS)


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Fact references that point at no dimension row."""
    return fk_report(build_star(Corpus(spark, root)), FOREIGN_KEYS)


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Null counts in required star-table columns."""
    return not_null_report(build_star(Corpus(spark, root)), REQUIRED)


def length_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values longer than their declared column length."""
    tables = build_star(Corpus(spark, root))
    return length_report(tables, length_limits(tables))
