"""Standings jobs: group tables of each edition's current results page, cleaned and labelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchsheet import presets
from matchsheet.functions import text as tx
from matchsheet.operators.sequence import fill_down, label_by_runs, position_within, run_bounds
from matchsheet.plans.pages import current_pages
from matchsheet.sources.tables import Corpus

COORDS = ["page_id", "table_idx", "row_idx"]
TABLE = ["page_id", "table_idx"]


def standing_rows(corpus: Corpus, cells: DataFrame | None = None, pages: DataFrame | None = None) -> DataFrame:
    """Standings cells of the given results pages (default: current ones), one row per coordinate.

    ``pages`` carries the edition context (page_id, edition_id, year, format, competition, label).
    """
    cells = corpus.standing_cells if cells is None else cells
    pages = current_pages(corpus, "results") if pages is None else pages
    return cells.join(pages, "page_id").dropDuplicates(COORDS)


def _any_header(headers: Column, needle: str) -> Column:
    return F.coalesce(F.exists(headers, lambda h: h.contains(needle)), F.lit(False))


def standing_tables(rows: DataFrame) -> DataFrame:
    """One row per table with the decision whether it is a group standings table.

    A standings table is centred (its style, white space removed, contains ``text-align:center``),
    has a header containing ``Team`` and one containing ``Qualification`` and none containing
    ``Grp``. In 1950 the last such table may carry ``Final result`` in place of ``Qualification``.
    Tests are case-sensitive.
    """
    tables = (rows.groupBy(*TABLE, "edition_id", "year", "format")
              .agg(F.min("table_style").alias("table_style"), F.min("headers").alias("headers"),
                   F.count(F.lit(1)).alias("n_rows")))
    h = F.col("headers")
    style = F.regexp_replace(F.coalesce(F.col("table_style"), F.lit("")), r"(?U)\s", "")
    base = style.contains("text-align:center") & _any_header(h, "Team") & ~_any_header(h, "Grp")
    qual = _any_header(h, "Qualification")
    final = _any_header(h, "Final result")
    candidate = base & (qual | final)
    last_candidate = F.max(F.when(candidate, F.col("table_idx"))).over(Window.partitionBy("page_id"))
    keep = base & (qual | ((F.col("year") == presets.FINAL_ROUND_TABLE_YEAR) & final
                           & (F.col("table_idx") == last_candidate)))
    return tables.withColumn("keep", keep)


def kept_standing_rows(corpus: Corpus, cells: DataFrame | None = None,
                       pages: DataFrame | None = None) -> DataFrame:
    """Rows of the kept standings tables, with normalized headers in ``hdr``."""
    rows = standing_rows(corpus, cells, pages)
    kept = standing_tables(rows).where("keep").select(*TABLE)
    return (rows.join(kept, TABLE, "left_semi")
            .withColumn("hdr", tx.normalized_headers(F.col("headers"))))


def _field(name: str) -> Column:
    return tx.field(F.col("cells"), F.col("hdr"), name)


def with_group_labels(rows: DataFrame, format_runs: DataFrame) -> DataFrame:
    """Label each row by its position on the page using the format's ``standing_group`` runs.

    Rows of editions without standings (1934, 1938) get no label and no position.
    """
    bounds = run_bounds(format_runs.where(F.col("kind") == "standing_group"), ["format"])
    labelled = position_within(rows, ["page_id"], ["table_idx", "row_idx"], "position")
    labelled = label_by_runs(labelled, bounds, ["format"], "position", "group_label")
    no_standings = F.col("year").isin(*presets.NO_STANDINGS_YEARS)
    return labelled.withColumn("group_label", F.when(~no_standings, F.col("group_label")))


def gs_round(label: Column, year: Column) -> Column:
    """Group round: in two-round editions digits 1–6 are round 1 and letters round 2."""
    two_rounds = year.isin(*presets.TWO_ROUND_YEARS)
    return (F.when(~two_rounds, F.lit("1"))
            .when(F.coalesce(label.rlike("[1-6]"), F.lit(False)), F.lit("1"))
            .when(F.coalesce(label.rlike(r"\p{L}"), F.lit(False)), F.lit("2"))
            .otherwise(F.lit("0")))


def cleaned_standings(corpus: Corpus, cells: DataFrame | None = None,
                      pages: DataFrame | None = None) -> DataFrame:
    """Every cleaned field of the kept standings rows (all years; labels only where defined)."""
    rows = kept_standing_rows(corpus, cells, pages)
    rows = with_group_labels(rows, corpus.format_runs)
    present = F.when(tx.has_field(F.col("cells"), F.col("hdr"), "Result"), F.struct(_field("Result").alias("v")))
    rows = fill_down(rows, present, TABLE, ["row_idx"], "_result_carry")
    pts_raw = _field("Pts")
    result = tx.utrim(F.col("_result_carry.v"))
    result = F.when(result.isNull() | (result == ""), F.lit(presets.DEFAULT_RESULT)).otherwise(result)
    fair = (F.col("year") > presets.FAIR_PLAY_AFTER_YEAR) & F.coalesce(pts_raw.contains("[a]"), F.lit(False))
    result = F.when(fair, F.concat(result, F.lit(presets.FAIR_PLAY_SUFFIX))).otherwise(result)
    team_raw = _field("Team")
    gd = F.when(F.col("year").isin(*presets.ZERO_GOAL_DIFFERENCE_YEARS), F.lit(0)).otherwise(
        tx.goal_difference(_field("GD")))
    out = rows.select(
        *COORDS, "edition_id", "year", "format", "competition", "label", "position", "group_label",
        gs_round(F.col("group_label"), F.col("year")).alias("gs_round"),
        tx.team_name(team_raw).alias("team"),
        tx.is_host(team_raw).alias("host"),
        tx.trimmed_int(_field("Pos")).alias("pos"),
        tx.trimmed_int(_field("Pld")).alias("pld"),
        tx.trimmed_int(_field("W")).alias("w"),
        tx.trimmed_int(_field("D")).alias("d"),
        tx.trimmed_int(_field("L")).alias("l"),
        tx.trimmed_int(_field("GF")).alias("gf"),
        tx.trimmed_int(_field("GA")).alias("ga"),
        gd.alias("gd"),
        tx.utrim(_field("GR")).alias("gr"),
        tx.trimmed_int(F.replace(pts_raw, F.lit("[a]"), F.lit(""))).alias("pts"),
        result.alias("result"),
    )
    phrases = corpus.result_phrases.select(F.col("phrase").alias("_phrase"), F.col("category"))
    return (out.join(phrases, out["result"] == phrases["_phrase"], "left").drop("_phrase"))


def labelled_standings(corpus: Corpus, cells: DataFrame | None = None,
                       pages: DataFrame | None = None) -> DataFrame:
    """Cleaned standings of editions that have standings (not 1934 or 1938)."""
    return cleaned_standings(corpus, cells, pages).where(~F.col("year").isin(*presets.NO_STANDINGS_YEARS))


# ---------------------------------------------------------------------------
# Named jobs
# ---------------------------------------------------------------------------

def select_standing_tables(spark: SparkSession, root: str) -> DataFrame:
    """Group standings tables of current results pages, decoy tables dropped."""
    rows = standing_rows(Corpus(spark, root))
    return standing_tables(rows).where("keep").select(*TABLE, "n_rows")


def normalize_standing_headers(spark: SparkSession, root: str) -> DataFrame:
    """Clean header names of every standings table."""
    rows = standing_rows(Corpus(spark, root))
    return (standing_tables(rows).where("keep")
            .select(*TABLE, tx.normalized_headers(F.col("headers")).alias("headers")))


def standing_group_labels(spark: SparkSession, root: str) -> DataFrame:
    """Group label of every standings row, by position on the page and the format's run lengths."""
    corpus = Corpus(spark, root)
    rows = kept_standing_rows(corpus).where(~F.col("year").isin(*presets.NO_STANDINGS_YEARS))
    return with_group_labels(rows, corpus.format_runs).select(*COORDS, "group_label")


def standing_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Clean team name, host flag and position of every standings row."""
    return cleaned_standings(Corpus(spark, root)).select(*COORDS, "team", "host", "pos")


def goal_difference(spark: SparkSession, root: str) -> DataFrame:
    """Signed goal difference and goal ratio text of every standings row."""
    return cleaned_standings(Corpus(spark, root)).select(*COORDS, "gd", "gr")


def points_and_results(spark: SparkSession, root: str) -> DataFrame:
    """Points and result text (spanning cells carried down, fair-play note added)."""
    return cleaned_standings(Corpus(spark, root)).select(*COORDS, "pts", "result")


def result_categories(spark: SparkSession, root: str) -> DataFrame:
    """Category (Advanced, Eliminated, Champions) of each standings result; unlisted gives null."""
    return cleaned_standings(Corpus(spark, root)).select(*COORDS, "result", "category")


def group_rounds(spark: SparkSession, root: str) -> DataFrame:
    """First- or second-round group of every standings row."""
    return cleaned_standings(Corpus(spark, root)).select(*COORDS, "gs_round")


def expected_standing_rows(format_runs: DataFrame) -> DataFrame:
    runs = format_runs.where(F.col("kind") == "standing_group").dropDuplicates(["format", "kind", "seq"])
    return runs.groupBy("format").agg(F.sum("run_length").cast("long").alias("expected"))


def standing_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per edition (1934 and 1938 excepted), expected against extracted standings rows."""
    corpus = Corpus(spark, root)
    actual = (kept_standing_rows(corpus).where(~F.col("year").isin(*presets.NO_STANDINGS_YEARS))
              .groupBy("edition_id").agg(F.count(F.lit(1)).alias("actual")))
    eds = corpus.editions.where(~F.col("year").isin(*presets.NO_STANDINGS_YEARS)).select("edition_id", "format")
    out = (eds.join(expected_standing_rows(corpus.format_runs), "format", "left")
           .join(actual, "edition_id", "left")
           .select("edition_id", F.coalesce("expected", F.lit(0)).cast("long").alias("expected"),
                   F.coalesce("actual", F.lit(0)).cast("long").alias("actual")))
    return out.withColumn("status", F.when(F.col("expected") == F.col("actual"), "ok").otherwise("mismatch"))


def clean_standing_cells(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned standings staging table: one row per group standings row."""
    return labelled_standings(Corpus(spark, root)).select(
        *COORDS, "edition_id", "year", "label", "group_label", "gs_round", "pos", "team", "host",
        "pld", "w", "d", "l", "gf", "ga", "gd", "gr", "pts", "result", "category")
