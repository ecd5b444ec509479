"""Declared schemas of the input tables and a typed reader for a corpus folder.

A corpus folder holds one Parquet dataset per table (``<root>/<name>.parquet``). Reading with a
declared schema keeps types stable across files and lets Spark prune columns at the scan: a job
that only needs page metadata never reads the ``html`` column.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EDITIONS = T.StructType([
    T.StructField("edition_id", T.LongType()),
    T.StructField("competition", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("team_count", T.IntegerType()),
    T.StructField("format", T.StringType()),
    T.StructField("squads_url", T.StringType()),
    T.StructField("results_url", T.StringType()),
])

PAGE_STORE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

SQUAD_CELLS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("table_idx", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("heading", T.StringType()),
    T.StructField("shirt_no", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("player", T.StringType()),
    T.StructField("birth_age", T.StringType()),
    T.StructField("caps", T.StringType()),
    T.StructField("goals", T.StringType()),
    T.StructField("club", T.StringType()),
])

STANDING_CELLS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("table_idx", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("table_style", T.StringType()),
    T.StructField("headers", T.ArrayType(T.StringType())),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

MATCH_CARDS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("card_idx", T.IntegerType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("home", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("away", T.StringType()),
    T.StructField("goal_rows", T.ArrayType(T.StringType())),
    T.StructField("location_links", T.ArrayType(T.StringType())),
    T.StructField("attendance_text", T.StringType()),
    T.StructField("referee_text", T.StringType()),
])

TEAM_CODES = T.StructType([
    T.StructField("team", T.StringType()),
    T.StructField("code", T.StringType()),
])

RESULT_PHRASES = T.StructType([
    T.StructField("phrase", T.StringType()),
    T.StructField("category", T.StringType()),
])

NAME_ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("preferred", T.StringType()),
])

FORMAT_RUNS = T.StructType([
    T.StructField("format", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("run_length", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "editions": EDITIONS,
    "page_store": PAGE_STORE,
    "page_updates": PAGE_STORE,
    "squad_cells": SQUAD_CELLS,
    "standing_cells": STANDING_CELLS,
    "match_cards": MATCH_CARDS,
    "team_codes": TEAM_CODES,
    "result_phrases": RESULT_PHRASES,
    "name_aliases": NAME_ALIASES,
    "format_runs": FORMAT_RUNS,
}

# The published star tables, as Spark reads them.
STAR_SCHEMAS: dict[str, str] = {
    "tournament_dim": "edition_id long, tournament_id string, year int, host string",
    "team_dim": "team string, team_id string, junk boolean",
    "player_dim": "player_id string, player string, country string, birth_date date",
    "roster_fact": "player_id string, edition_id long, tournament_id string, team_id string, player string, "
                   "country string, shirt_no string, position string, captain boolean, club string, caps int, "
                   "birth_date date, age int, goals int",
    "match_fact": "match_id long, edition_id long, tournament_id string, stage string, group_label string, "
                  "home string, away string, home_team_id string, away_team_id string, home_score int, "
                  "away_score int, winner string, winner_id string, match_date date",
    "group_fact": "group_id long, edition_id long, tournament_id string, team_id string, team string, "
                  "group_label string, gs_round string, pos int, pld int, w int, d int, l int, gf int, ga int, "
                  "gd int, pts int, category string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of a corpus folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Corpus:
    """The input tables of one corpus folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def with_pages(self, pages: DataFrame) -> Corpus:
        """The same corpus with other stored pages, such as a batch of new fetches."""
        other = Corpus(self.spark, self.root)
        other.page_store = pages
        return other

    @cached_property
    def page_updates(self) -> DataFrame:
        return self.table("page_updates")

    @cached_property
    def editions(self) -> DataFrame:
        return self.table("editions")

    @cached_property
    def page_store(self) -> DataFrame:
        return self.table("page_store")

    @cached_property
    def squad_cells(self) -> DataFrame:
        return self.table("squad_cells")

    @cached_property
    def standing_cells(self) -> DataFrame:
        return self.table("standing_cells")

    @cached_property
    def match_cards(self) -> DataFrame:
        return self.table("match_cards")

    @cached_property
    def team_codes(self) -> DataFrame:
        return self.table("team_codes")

    @cached_property
    def result_phrases(self) -> DataFrame:
        return self.table("result_phrases")

    @cached_property
    def name_aliases(self) -> DataFrame:
        return self.table("name_aliases")

    @cached_property
    def format_runs(self) -> DataFrame:
        return self.table("format_runs")
