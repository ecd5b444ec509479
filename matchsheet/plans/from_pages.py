"""End-to-end jobs from stored pages: extract, clean, label and model.

Each job extracts rows from every good stored page in the task that scans it (the html never
moves), keeps the rows of the chosen fetch of each edition's page by a semi-join on ``page_id``,
and then runs the same cleaning steps as the jobs over pre-extracted cells.

A job parses only the pages that editions name for the kinds of rows it needs, each of them once
(``extract_page_parts``), writes the extracted rows and the page choice once, and feeds every kind from
those two small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchsheet import presets
from matchsheet.functions import text as tx
from matchsheet.operators import html as H
from matchsheet.operators.sequence import fill_down, position_within
from matchsheet.plans.matches import STAGING_COLUMNS, cleaned_cards, with_stage_labels
from matchsheet.plans.pages import chosen_pages, heading_tag, read_pages_once
from matchsheet.plans.squads import clean_squad_rows, cleaned_squads, squad_rows
from matchsheet.plans.standings import cleaned_standings
from matchsheet.plans.star import (
    build_match_fact, build_player_dim, build_roster_fact, build_star, build_team_dim, build_tournament_dim,
    match_fact, roster_fact, star_integrity, table_summary, with_standings)
from matchsheet.session import materialize
from matchsheet.sources.tables import Corpus

CONTEXT = ["page_id", "edition_id", "year", "format", "competition", "label"]


def _chosen(corpus: Corpus, kind: str, chosen: DataFrame | None) -> DataFrame:
    """Chosen pages of one kind: from ``chosen`` (all kinds, computed once) when given."""
    if chosen is None:
        return chosen_pages(corpus, kind)
    return chosen.where(F.col("kind") == kind)


def _header_key(h):
    return tx.utrim(F.regexp_replace(h, r"\[[0-9]+\]", ""))


def squad_cells_from_pages(corpus: Corpus, parts: DataFrame | None = None,
                           chosen: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Squad rows of the chosen squads pages in the shape of extracted squad cells, and their context.

    Columns are found by header name (footnotes removed): ``No.``, ``Pos.``, ``Player``,
    ``Date of birth (age)``, ``Caps``, ``Goals`` and ``Club``. An empty cell is null, rows without a
    player are left out, and goals are read only in years whose tables list them. ``parts`` (rows of
    ``extract_page_parts``) and ``chosen`` (all chosen pages) replace the page scans when given.
    """
    chosen = _chosen(corpus, "squads", chosen).select(*CONTEXT)
    rows = H.part_rows(parts, "squad", H.SQUAD_ROWS)
    rows = rows.join(chosen.select("page_id", "year"), "page_id")
    heading = F.when(heading_tag(F.col("year")) == "h2", F.col("heading_h2")).otherwise(F.col("heading_h3"))
    keys = F.transform(F.col("headers"), _header_key)

    def cell(name: str):
        pos = F.array_position(keys, F.lit(name))
        text = F.get(F.col("cells"), (pos - 1).cast("int"))
        return F.when((pos > 0) & (tx.utrim(text) != ""), text)

    cells = rows.select(
        "page_id", "table_idx", "row_idx", heading.alias("heading"),
        cell("No.").alias("shirt_no"), cell("Pos.").alias("position"), cell("Player").alias("player"),
        cell("Date of birth (age)").alias("birth_age"), cell("Caps").alias("caps"),
        F.when(F.col("year").isin(*presets.GOALS_YEARS), cell("Goals")).alias("goals"), cell("Club").alias("club"))
    return cells.where(F.col("player").isNotNull()), chosen


def standing_cells_from_pages(corpus: Corpus, parts: DataFrame | None = None,
                              chosen: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Body rows of ``wikitable`` tables on the chosen results pages, and their context."""
    chosen = _chosen(corpus, "results", chosen).select(*CONTEXT)
    rows = H.part_rows(parts, "table", H.TABLE_ROWS)
    return rows.join(chosen.select("page_id"), "page_id", "left_semi"), chosen


def layout_rows_from_pages(corpus: Corpus, parts: DataFrame | None = None,
                           chosen: DataFrame | None = None) -> DataFrame:
    """Match rows of the layout tables on chosen results pages, each with the date above it."""
    chosen = _chosen(corpus, "results", chosen).where(F.col("year").isin(*presets.LAYOUT_TABLE_YEARS))
    rows = H.part_rows(parts, "layout", H.LAYOUT_ROWS)
    rows = rows.join(chosen.select(*CONTEXT), "page_id")
    rows = fill_down(rows, F.col("date_text"), ["page_id"], ["row_idx"], "match_date_text")
    return rows.where(F.col("kind") == "match")


def card_cells_from_pages(corpus: Corpus, parts: DataFrame | None = None,
                          chosen: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Match rows of the chosen results pages: layout-table rows first, then match boxes.

    Layout rows become cards with the joined venue links as their only location and no time,
    attendance, referee or goals; box ``card_idx`` values follow the layout rows of their page.
    """
    results = _chosen(corpus, "results", chosen).select(*CONTEXT)
    cards = H.part_rows(parts, "card", H.CARDS)
    cards = cards.join(results.select("page_id"), "page_id", "left_semi")
    layout = layout_rows_from_pages(corpus, parts, chosen)
    layout = position_within(layout, ["page_id"], ["row_idx"], "card_idx")
    n_layout = layout.groupBy("page_id").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    venue = F.array_join(F.col("venue_links"), ", ")
    layout_cards = layout.select(
        "page_id", "card_idx", F.col("match_date_text").alias("date_text"),
        F.lit(None).cast("string").alias("time_text"), "home", "score", "away",
        F.array().cast("array<string>").alias("goal_rows"),
        F.when(F.size("venue_links") > 0, F.array(venue)).otherwise(F.array().cast("array<string>"))
        .alias("location_links"),
        F.lit(None).cast("string").alias("attendance_text"), F.lit(None).cast("string").alias("referee_text"))
    boxes = (cards.join(n_layout, "page_id", "left")
             .withColumn("card_idx", (F.col("card_idx") + F.coalesce(F.col("_n"), F.lit(0))).cast("int"))
             .drop("_n"))
    return boxes.unionByName(layout_cards), results


def staging_from_pages(corpus: Corpus) -> dict[str, DataFrame]:
    """The three staging tables (``rosters``, ``standings``, ``matches``), with each page parsed once."""
    parts, chosen = read_pages_once(corpus)
    standings = cleaned_standings(corpus, *standing_cells_from_pages(corpus, parts, chosen))
    return {"rosters": cleaned_squads(corpus, *squad_cells_from_pages(corpus, parts, chosen)),
            "standings": with_standings(standings).drop("format", "competition", "position"),
            "matches": cleaned_cards(corpus, *card_cells_from_pages(corpus, parts, chosen)).select(*STAGING_COLUMNS)}


def rosters_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Roster staging table extracted and cleaned from each edition's chosen squads page."""
    corpus = Corpus(spark, root)
    parts, chosen = read_pages_once(corpus, ("squad",))
    cells, pages = squad_cells_from_pages(corpus, parts, chosen)
    return clean_squad_rows(squad_rows(corpus, cells, pages), corpus.name_aliases)


def standings_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Standings staging table extracted from each edition's chosen results page."""
    corpus = Corpus(spark, root)
    parts, chosen = read_pages_once(corpus, ("table",))
    cells, pages = standing_cells_from_pages(corpus, parts, chosen)
    return with_standings(cleaned_standings(corpus, cells, pages)).drop("format", "competition", "position")


def matches_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Match staging table from match boxes and layout tables of each edition's chosen results page."""
    corpus = Corpus(spark, root)
    parts, chosen = read_pages_once(corpus, ("card", "layout"))
    cards, pages = card_cells_from_pages(corpus, parts, chosen)
    return cleaned_cards(corpus, cards, pages).select(*STAGING_COLUMNS)


def layout_table_matches(spark: SparkSession, root: str) -> DataFrame:
    """Matches of layout-table results pages: date, teams, score, venue, stage and group."""
    corpus = Corpus(spark, root)
    parts, chosen = read_pages_once(corpus, ("layout",))
    rows = layout_rows_from_pages(corpus, parts, chosen)
    rows = with_stage_labels(rows, corpus.format_runs, ["row_idx"])
    return rows.select(
        "page_id", "edition_id", "ordinal", F.col("match_date_text").alias("date_text"),
        tx.match_date(F.col("match_date_text")).alias("match_date"),
        tx.utrim(F.col("home")).alias("home"), tx.utrim(F.col("away")).alias("away"), "score",
        tx.home_goals(F.col("score")).alias("home_score"), tx.away_goals(F.col("score")).alias("away_score"),
        F.array_join(F.col("venue_links"), ", ").alias("venue"), "stage", "group_label")


def match_fact_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Match fact with dense ids and keys, from the chosen results pages alone."""
    corpus = Corpus(spark, root)
    return match_fact_from_parts(corpus, *read_pages_once(corpus, ("table", "card", "layout")))


def match_fact_from_parts(corpus: Corpus, parts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Match fact from the table, card and layout rows of pages that were read, for the given page choice."""
    standings = cleaned_standings(corpus, *standing_cells_from_pages(corpus, parts, chosen))
    teams = materialize(build_team_dim(standings, corpus.team_codes), "team_dim")
    cards = cleaned_cards(corpus, *card_cells_from_pages(corpus, parts, chosen))
    return build_match_fact(cards, build_tournament_dim(corpus.editions), teams)


def roster_fact_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Roster fact with team, keys and cleaned squad fields, from the chosen pages alone."""
    corpus = Corpus(spark, root)
    return roster_fact_from_parts(corpus, *read_pages_once(corpus, ("squad", "table")))


def staged_squads(corpus: Corpus, parts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Cleaned squad rows of the given pages, written once."""
    return materialize(cleaned_squads(corpus, *squad_cells_from_pages(corpus, parts, chosen)), "roster-staging")


def roster_fact_from_parts(corpus: Corpus, parts: DataFrame, chosen: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Roster fact from the squad and table rows of pages that were read, for the given page choice.

    ``staged`` holds the :func:`staged_squads` of these and maybe other pages, if they were cleaned before.
    """
    standings = cleaned_standings(corpus, *standing_cells_from_pages(corpus, parts, chosen))
    if staged is None:
        squads = staged_squads(corpus, parts, chosen)
    else:
        squads = staged.join(chosen.where(F.col("kind") == "squads").select("page_id"), "page_id", "left_semi")
    return build_roster_fact(squads, build_player_dim(squads), build_tournament_dim(corpus.editions),
                             build_team_dim(standings, corpus.team_codes))


def count_differences(cells: DataFrame, pages: DataFrame, fact: str) -> DataFrame:
    """Per edition, the rows of two versions of a fact and those without an equal partner.

    Equal rows are counted on each side, so a row that one side repeats more often leaves copies over.
    """
    sides = (cells.withColumns({"_c": F.lit(1), "_p": F.lit(0)})
             .unionByName(pages.withColumns({"_c": F.lit(0), "_p": F.lit(1)})))
    rows = sides.groupBy(*cells.columns).agg(F.sum("_c").alias("_c"), F.sum("_p").alias("_p"))
    over = lambda a, b: F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0)))
    counts = rows.groupBy("edition_id").agg(F.sum("_c").alias("n_cells"), F.sum("_p").alias("n_pages"),
                                            over("_c", "_p").alias("only_cells"), over("_p", "_c").alias("only_pages"))
    status = F.when((F.col("only_cells") == 0) & (F.col("only_pages") == 0), "ok").otherwise("mismatch")
    return counts.select(F.lit(fact).alias("fact"), "*", status.alias("status"))


def fact_path_differences(spark: SparkSession, root: str) -> DataFrame:
    """Edition by edition, how the facts from extracted cells differ from those from stored pages.

    Both facts come from one pass over the pages.
    """
    corpus = Corpus(spark, root)
    read = read_pages_once(corpus)
    matches = count_differences(match_fact(spark, root).drop("match_id"),
                                match_fact_from_parts(corpus, *read).drop("match_id"), "match")
    rosters = count_differences(roster_fact(spark, root), roster_fact_from_parts(corpus, *read), "roster")
    return matches.unionByName(rosters)


def star_from_pages(corpus: Corpus, all_teams: bool = False) -> dict[str, DataFrame]:
    """The six star tables built from the stored pages alone.

    The html column is read once: the parse pass reads every good fetch a single time and
    records which pages it read, so the page choice needs only the fetch metadata columns.
    """
    parts, chosen = read_pages_once(corpus)
    sq_cells, sq_pages = squad_cells_from_pages(corpus, parts, chosen)
    st_cells, st_pages = standing_cells_from_pages(corpus, parts, chosen)
    mc_cells, mc_pages = card_cells_from_pages(corpus, parts, chosen)
    return build_star(corpus,
                      squads=cleaned_squads(corpus, sq_cells, sq_pages),
                      standings=cleaned_standings(corpus, st_cells, st_pages),
                      cards=cleaned_cards(corpus, mc_cells, mc_pages), all_teams=all_teams)


def star_schema_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whole job from stored pages to the six star tables with integrity reports.

    Returns one row per star table (row count) and per integrity report (violation rows).
    """
    tables = star_from_pages(Corpus(spark, root))
    reports = star_integrity(tables)
    summary = table_summary(tables).select(F.lit("table").alias("kind"), F.col("table_name").alias("name"),
                                           "n_rows")
    for name, df in reports.items():
        summary = summary.unionByName(df.agg(F.count(F.lit(1)).alias("n_rows"))
                                      .select(F.lit("report").alias("kind"), F.lit(name).alias("name"), "n_rows"))
    return summary
