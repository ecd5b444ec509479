"""Publishing jobs: write the star tables out and read them back.

Each job builds the star tables once (``build_star`` writes each of them to the shared checkpoint
folder, so the writes and the read-back do not rebuild them), writes them to a sink below a fresh
folder of the checkpoint folder unless a target is given, and returns one row per table read back
from the sink.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchsheet.session import checkpoint_dir
from matchsheet.sources.sinks import publish_catalog, read_csv_tables, write_csv_tables
from matchsheet.sources.tables import STAR_SCHEMAS, Corpus
from matchsheet.plans.from_pages import star_from_pages
from matchsheet.plans.star import build_star, star_integrity


def _work(spark: SparkSession, kind: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def _counts(tables: dict[str, DataFrame], where: dict[str, str] | None = None) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), F.lit((where or {}).get(name)).alias("location"), "n_rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish_csv_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the six star tables as CSV folders (header, UTF-8 with byte-order mark)."""
    tables = build_star(Corpus(spark, root))
    out = target or _work(spark, "csv")
    paths = write_csv_tables(tables, out)
    return _counts(read_csv_tables(spark, out, STAR_SCHEMAS), paths)


def reload_csv_tables(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Read the six star tables back from CSV folders with their declared schemas.

    Without ``source`` the tables are first built and written to a fresh folder, so the job shows a
    full write-and-read round trip.
    """
    folder = source
    if folder is None:
        folder = _work(spark, "csv")
        write_csv_tables(build_star(Corpus(spark, root)), folder)
    back = read_csv_tables(spark, folder, STAR_SCHEMAS)
    return _counts(back, {n: f"{folder.rstrip('/')}/{n}" for n in back})


def publish_catalog_tables(spark: SparkSession, root: str, database: str = "matchsheet_star",
                           location: str | None = None) -> DataFrame:
    """Rebuild the six typed star tables of a catalog database."""
    tables = build_star(Corpus(spark, root))
    where = location or _work(spark, "catalog")
    names = publish_catalog(spark, tables, database, location=where, replace=True)
    back = {n.split(".", 1)[1]: spark.table(n) for n in names}
    return _counts(back, {n.split(".", 1)[1]: n for n in names})


def publish_checked(spark: SparkSession, tables: dict[str, DataFrame], database: str, target: str) -> DataFrame:
    """Publish star tables as catalog tables and CSV folders if all four integrity reports are empty.

    Returns ``table_name, n_rows, n_violations, published``. The reports are kept below ``target``. If any
    has a row, or a write fails, the tables published earlier stay as they are: every run writes new
    folders, and the database's property ``csv_folder`` names the CSV folders in force.
    """
    run = f"{target.rstrip('/')}/run-{uuid.uuid4().hex}"
    found = None
    for name, report in star_integrity(tables).items():
        report.write.parquet(f"{run}/{name}")
        rows = spark.read.parquet(f"{run}/{name}").select("table_name")
        found = rows if found is None else found.union(rows)
    clean = found.isEmpty()
    if clean:
        standing = tables["group_fact"].select("team", F.lit(0).alias("_added")).distinct()
        teams = tables["team_dim"].join(standing, "team", "left").orderBy(F.coalesce("_added", F.lit(1)), "team")
        ordered = tables | {"team_dim": teams.select(*tables["team_dim"].columns),
                            "player_dim": tables["player_dim"].orderBy("country", "player", "birth_date")}
        write_csv_tables(ordered, f"{run}/csv")
        publish_catalog(spark, ordered, database, location=f"{run}/catalog", replace=True)
        spark.sql(f"ALTER DATABASE `{database}` SET DBPROPERTIES ('csv_folder' = '{run}/csv')")
    violations = found.groupBy("table_name").agg(F.count("*").alias("n_violations"))
    return (_counts(tables).select("table_name", "n_rows").join(violations, "table_name", "left")
            .select("table_name", "n_rows", F.coalesce("n_violations", F.lit(0)).cast("long").alias("n_violations"),
                    F.lit(clean).alias("published")))


def publish_from_pages(spark: SparkSession, root: str, database: str = "matchsheet_pages",
                       target: str | None = None) -> DataFrame:
    """Whole job from stored pages to published star tables, gated by the integrity reports."""
    return publish_checked(spark, star_from_pages(Corpus(spark, root), all_teams=True), database,
                           target or _work(spark, "published"))
