"""Staging tables that follow new page fetches, one edition's page at a time.

A state folder keeps what earlier batches gave. Every run only adds to it:

- ``rosters``, ``standings``, ``matches``: the rows extracted by a run, in its own ``run=`` folder;
- ``fetches``: the fetches by which a run replaced earlier ones, with a digest of their html and the run
  whose rows belong to it;
- ``runs``: a row for each finished run, written last. What an unfinished run left is never read.

So the rows of unchanged pages stay in the files they are in, and a batch may be applied again, also after
a run that stopped part-way. The tables depend on the editions and lookup tables too: when those change for
editions whose pages don't, start a new state folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchsheet.plans.from_pages import staging_from_pages
from matchsheet.plans.pages import MOST_URLS_HELD, UPSERT_SPLIT, edition_pages, good_fetch, utc
from matchsheet.session import checkpoint_dir, materialize
from matchsheet.sources.tables import Corpus

FETCHES = "url string, fetched_at timestamp, page_id long, digest string, rows_run string, run string"
TABLE_PAGES = {"rosters": "squads", "standings": "results", "matches": "results"}


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the state folder; empty before the first run."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def current_fetches(spark: SparkSession, state: str) -> DataFrame:
    """The latest good fetch of each url over all finished runs, with the run that holds its rows."""
    finished = _stored(spark, f"{state}/runs", "run string")
    latest = F.max(F.struct("fetched_at", "page_id", "digest", "rows_run")).alias("f")
    return (_stored(spark, f"{state}/fetches", FETCHES).join(finished, "run", "left_semi")
            .groupBy("url").agg(latest).select("url", "f.*"))


def refresh_staging(corpus: Corpus, batch: DataFrame, state: str) -> DataFrame:
    """Bring the staging tables below ``state`` up to date with a batch of fetches.

    Per url, the latest good fetch (ties: larger page id) of all batches counts, in whatever order they come.
    Only pages whose html differs from the one before are parsed. Returns ``edition_id, kind`` of their editions.
    """
    spark, run = corpus.spark, f"run-{uuid.uuid4().hex}"
    wanted = edition_pages(corpus.editions)
    age = F.struct("fetched_at", "page_id")
    best = (batch.where(good_fetch()).groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", F.sha2("html", 256).alias("digest"))).alias("n"))
            .select("url", "n.*").join(wanted.select("url"), "url", "left_semi"))
    known = current_fetches(spark, state).select("url", age.alias("_age"), F.col("digest").alias("_digest"), F.col("rows_run").alias("_rows"))
    newer = best.join(known, "url", "left").where(F.col("_age").isNull() | (age > F.col("_age")))
    same = F.col("digest").eqNullSafe(F.col("_digest"))
    newer = materialize(newer.select("url", "fetched_at", "page_id", "digest", F.when(same, F.col("_rows")).otherwise(run).alias("rows_run")), "newer")
    changed = newer.where(F.col("rows_run") == run)
    ids = changed.select("page_id")
    pages = batch.join(F.broadcast(ids) if ids.count() <= MOST_URLS_HELD else ids, "page_id", "left_semi")
    for name, rows in staging_from_pages(corpus.with_pages(pages)).items():
        rows.write.parquet(f"{state}/{name}/run={run}")
    newer.write.parquet(f"{state}/fetches/run={run}")
    spark.range(1).select(F.lit(run).alias("run")).coalesce(1).write.mode("append").parquet(f"{state}/runs")
    return wanted.join(changed.select("url"), "url").select("edition_id", "kind")


def staging_tables(corpus: Corpus, state: str) -> dict[str, DataFrame]:
    """The staging tables as they stand: equal to those built from all fetches at once."""
    pages = edition_pages(corpus.editions).join(current_fetches(corpus.spark, state), "url")
    tables = {}
    for name, kind in TABLE_PAGES.items():
        rows = corpus.spark.read.parquet(f"{state}/{name}")
        now = pages.where(F.col("kind") == kind).select("edition_id", F.col("rows_run").alias("run"), F.col("page_id").alias("_page"))
        tables[name] = (rows.join(now, ["edition_id", "run"]).withColumn("page_id", F.col("_page"))
                        .select(*[c for c in rows.columns if c != "run"]))
    return tables


def refresh_changed_editions(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Build the staging tables from fetches before April 2026, then refresh them with the later ones.

    Returns per edition which of its pages the later fetches changed, and its rows in each table.
    """
    corpus = Corpus(spark, root)
    state = state or f"{checkpoint_dir(spark).rstrip('/')}/staging-{uuid.uuid4().hex}"
    cut = F.col("fetched_at") < utc(UPSERT_SPLIT)
    refresh_staging(corpus, corpus.page_store.where(cut), state)
    changed = refresh_staging(corpus, corpus.page_store.where(~cut), state)
    flags = changed.groupBy("edition_id").agg(*(F.bool_or(F.col("kind") == kind).alias(f"{kind}_changed") for kind in ("squads", "results")))
    out = corpus.editions.select("edition_id").join(flags, "edition_id", "left").fillna(False)
    for (name, rows), count in zip(staging_tables(corpus, state).items(), ("n_players", "n_standings", "n_matches")):
        out = out.join(rows.groupBy("edition_id").agg(F.count("*").alias(count)), "edition_id", "left")
    return out.fillna(0)
