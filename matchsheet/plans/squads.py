"""Squad jobs: one cleaned roster row per player row of each edition's current squads page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchsheet import presets
from matchsheet.functions import text as tx
from matchsheet.functions.accents import strip_accents
from matchsheet.operators.sequence import rows_with_repeated_keys
from matchsheet.plans.pages import current_pages
from matchsheet.session import materialize
from matchsheet.sources.tables import Corpus

COORDS = ["page_id", "table_idx", "row_idx"]


def squad_rows(corpus: Corpus, cells: DataFrame | None = None, pages: DataFrame | None = None) -> DataFrame:
    """Squad cells of the given squads pages (default: current ones), one row per coordinate.

    Repeated copies of a coordinate are identical, so any copy may stand for it. ``pages``
    carries the edition context (page_id, edition_id, year, format, competition, label).
    """
    cells = corpus.squad_cells if cells is None else cells
    pages = current_pages(corpus, "squads") if pages is None else pages
    return cells.join(pages, "page_id").dropDuplicates(COORDS)


def clean_name(c) -> "F.Column":
    """Full name cleaning: markers and notes removed, spaces squeezed, particles fixed, accents stripped."""
    return strip_accents(tx.tidy_player_name(c))


def alias_table(aliases: DataFrame) -> DataFrame:
    """Aliases and preferred spellings, both cleaned like player names (one row per cleaned alias)."""
    cleaned = aliases.select(clean_name(F.col("alias")).alias("alias_clean"),
                             clean_name(F.col("preferred")).alias("preferred_clean"))
    return cleaned.groupBy("alias_clean").agg(F.min("preferred_clean").alias("preferred_clean"))


def with_clean_player(rows: DataFrame, aliases: DataFrame, raw: str = "player", out: str = "player") -> DataFrame:
    """Add the cleaned player name, replacing alias spellings by the preferred one."""
    named = rows.withColumn("_player_clean", clean_name(F.col(raw)))
    lookup = alias_table(aliases)
    joined = named.join(lookup, named["_player_clean"] == lookup["alias_clean"], "left")
    return (joined.withColumn(out, F.coalesce(F.col("preferred_clean"), F.col("_player_clean")))
            .drop("_player_clean", "alias_clean", "preferred_clean"))


def country_of(heading) -> "F.Column":
    """Team name from the heading before a squad table: ``[edit]`` removed, trimmed, empty is null."""
    return tx.empty_to_null(tx.utrim(F.replace(heading, F.lit("[edit]"), F.lit(""))))


def club_name(raw) -> "F.Column":
    """Club trimmed of outer white space; an empty cell means no club is known (null)."""
    return tx.empty_to_null(tx.utrim(raw))


def shirt_number(raw, year) -> "F.Column":
    t = tx.utrim(raw)
    missing = t.isNull() | (t == "")
    return (F.when(missing & (year <= presets.LAST_UNNUMBERED_YEAR), F.lit("-"))
            .when(missing, F.lit(None).cast("string"))
            .otherwise(t))


def clean_squad_rows(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every cleaned roster field of squad rows (see :func:`clean_squad_cells`)."""
    df = with_clean_player(rows, aliases, raw="player", out="player_clean")
    return df.select(
        *COORDS, "edition_id", "year", "competition", "label",
        country_of(F.col("heading")).alias("country"),
        shirt_number(F.col("shirt_no"), F.col("year")).alias("shirt_no"),
        F.col("position"),
        F.col("player_clean").alias("player"),
        tx.is_captain(F.col("player")).alias("captain"),
        tx.birth_date(F.col("birth_age")).alias("birth_date"),
        tx.birth_age(F.col("birth_age")).alias("age"),
        tx.caps_count(F.col("caps")).alias("caps"),
        tx.digits_int(tx.utrim(F.col("goals"))).alias("goals"),
        club_name(F.col("club")).alias("club"),
    )


def cleaned_squads(corpus: Corpus, cells: DataFrame | None = None, pages: DataFrame | None = None) -> DataFrame:
    return clean_squad_rows(squad_rows(corpus, cells, pages), corpus.name_aliases)


# ---------------------------------------------------------------------------
# Named jobs
# ---------------------------------------------------------------------------

def captain_flags(spark: SparkSession, root: str) -> DataFrame:
    """Captain flag from the `` (c)``/`` (captain)`` marker, and the name without it."""
    rows = squad_rows(Corpus(spark, root))
    return rows.select(*COORDS, tx.is_captain(F.col("player")).alias("captain"),
                       tx.drop_captain_marker(F.col("player")).alias("player_text"))


def clean_player_names(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned player name of every squad row, with preferred spellings applied."""
    corpus = Corpus(spark, root)
    return with_clean_player(squad_rows(corpus), corpus.name_aliases).select(*COORDS, "player")


def player_birth_fields(spark: SparkSession, root: str) -> DataFrame:
    """Birth date and age read from the raw birth text of every squad row."""
    rows = squad_rows(Corpus(spark, root))
    return rows.select(*COORDS, tx.birth_date(F.col("birth_age")).alias("birth_date"),
                       tx.birth_age(F.col("birth_age")).alias("age"))


def birth_parse_report(spark: SparkSession, root: str) -> DataFrame:
    """Per edition, missing birth texts against failed birth-date parses."""
    rows = squad_rows(Corpus(spark, root))
    raw_missing = tx.birth_missing(F.col("birth_age"))
    parsed_missing = tx.birth_date(F.col("birth_age")).isNull()
    out = (rows.groupBy("edition_id")
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.count_if(raw_missing).alias("raw_missing"),
                F.count_if(parsed_missing).alias("parsed_missing")))
    return out.withColumn("status", F.when(F.col("raw_missing") == F.col("parsed_missing"), "approved")
                          .otherwise("warning"))


def parse_caps(spark: SparkSession, root: str) -> DataFrame:
    """Caps of every squad row as an integer, missing values as zero."""
    rows = squad_rows(Corpus(spark, root))
    return rows.select(*COORDS, tx.caps_count(F.col("caps")).alias("caps"))


def shirt_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Shirt number text (``-`` for missing numbers up to 1950) and goals of every squad row."""
    rows = squad_rows(Corpus(spark, root))
    return rows.select(*COORDS, shirt_number(F.col("shirt_no"), F.col("year")).alias("shirt_no"),
                       tx.digits_int(tx.utrim(F.col("goals"))).alias("goals"))


def squad_table_countries(rows: DataFrame) -> DataFrame:
    """One row per squad table: its team (from the heading) and player count."""
    return (rows.groupBy("edition_id", "page_id", "table_idx")
            .agg(F.min("heading").alias("heading"), F.count(F.lit(1)).alias("n_players"))
            .select("edition_id", "page_id", "table_idx", country_of(F.col("heading")).alias("country"),
                    "n_players"))


def squad_countries(spark: SparkSession, root: str) -> DataFrame:
    """Team of every squad table, named by the heading before it."""
    return squad_table_countries(squad_rows(Corpus(spark, root)))


def squad_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per edition: squad tables, distinct player rows and repeated copies."""
    corpus = Corpus(spark, root)
    pages = current_pages(corpus, "squads").select("page_id", "edition_id")
    copies = (corpus.squad_cells.groupBy(*COORDS).agg(F.count(F.lit(1)).alias("_copies"))
              .join(pages, "page_id"))
    return (copies.groupBy("edition_id")
            .agg(F.count_distinct("page_id", "table_idx").alias("n_tables"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.col("_copies") - 1).cast("long").alias("n_repeats")))


def duplicate_squad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every copy of squad rows whose coordinates occur more than once, with the copy count."""
    cells = Corpus(spark, root).squad_cells.select(*COORDS, "player", "club")
    return rows_with_repeated_keys(cells, COORDS, "n", null_safe=False).select(*COORDS, "player", "club", "n")


def clean_squad_cells(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned roster staging table, one row per squad player row of current squads pages."""
    return cleaned_squads(Corpus(spark, root))


def club_squad_counts(spark: SparkSession, root: str) -> DataFrame:
    """Squad players and distinct teams per club and edition."""
    rows = squad_rows(Corpus(spark, root))
    club = tx.utrim(F.col("club"))
    return (rows.select(club.alias("club"), "edition_id", country_of(F.col("heading")).alias("country"))
            .where(F.col("club").isNotNull() & (F.col("club") != ""))
            .groupBy("club", "edition_id")
            .agg(F.count(F.lit(1)).alias("n_players"), F.count_distinct("country").alias("n_countries")))


def player_careers(spark: SparkSession, root: str) -> DataFrame:
    """Each player's appearances across editions, teams and competitions."""
    rows = cleaned_squads(Corpus(spark, root)).where(F.col("player").isNotNull())
    return (rows.groupBy("player", "birth_date")
            .agg(F.count_distinct("edition_id").alias("n_editions"),
                 F.count_distinct("country").alias("n_countries"),
                 F.count_distinct("competition").alias("n_competitions"),
                 F.min("year").alias("first_year"),
                 F.max("year").alias("last_year")))


def approx_distinct_players(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct (player, birth date) pairs per competition, estimated with HyperLogLog++.

    The sketch keeps a fixed-size register array per competition, so the estimate costs the same
    memory however many rows a competition has; ``rsd`` bounds the relative standard deviation.
    """
    rows = cleaned_squads(Corpus(spark, root)).where(F.col("player").isNotNull())
    key = F.xxhash64(F.col("player"), F.coalesce(F.date_format("birth_date", "yyyy-MM-dd"), F.lit("\u0000")))
    return (rows.groupBy("competition")
            .agg(F.approx_count_distinct(key, rsd).cast("long").alias("n_players_approx")))


def alias_candidates(squads: DataFrame) -> DataFrame:
    """Pairs of names with one birth date, one country and the same first or last word.

    Names meet by that word. Few words bring names together, so these are found first, by a hash of what
    must be equal, and only the names that have one are joined with each other.
    """
    names = materialize(
        squads.where("player <> '' and country <> '' and birth_date is not null")
        .groupBy("country", "birth_date", F.col("player").alias("name"))
        .agg(F.collect_set("edition_id").alias("editions")), "player-names")
    words = F.filter(F.split(F.lower("name"), r"(?U)\s+"), lambda w: w != "")
    ends = F.array(F.struct(F.lit("first").alias("end"), F.get(words, F.lit(0)).alias("word")),
                   F.struct(F.lit("last").alias("end"), F.try_element_at(words, F.lit(-1)).alias("word")))
    meeting = ["country", "birth_date", "end", "word"]
    keyed = names.select("*", F.inline(ends)).withColumn("meeting", F.xxhash64(*meeting))
    shared = materialize(keyed.groupBy("meeting").count().where("count > 1").select("meeting"), "shared-words")
    keyed = keyed.join(shared, "meeting", "left_semi").select(*meeting, "name", "editions")
    pairs = keyed.alias("a").join(keyed.alias("b"), meeting).where("a.name < b.name")
    return pairs.select("country", "birth_date", F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"),
                        F.size("a.editions").cast("long").alias("editions_a"), F.size("b.editions").cast("long").alias("editions_b"),
                        F.arrays_overlap("a.editions", "b.editions").alias("same_edition")).dropDuplicates(
                            ["country", "birth_date", "name_a", "name_b"])


def player_alias_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Names that probably mean one person spelled two ways, for review as new aliases."""
    return alias_candidates(cleaned_squads(Corpus(spark, root)))
