"""Jobs over the page store: which stored fetch serves each edition, and what changed.

Only page metadata (``url``, ``page_id``, ``fetched_at``, ``status``) is shuffled here; the
``html`` column is read where a job must test or return it, and is joined by ``page_id`` only once
the chosen fetches are known.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchsheet import presets
from matchsheet.functions import text as tx
from matchsheet.operators import html as H
from matchsheet.session import arrow_batches, checkpoint_dir, materialize
from matchsheet.sources.tables import Corpus

KINDS = ("squads", "results")


def utc(ts: str) -> Column:
    """A timestamp literal given in UTC, independent of the session time zone."""
    return F.lit(datetime.fromisoformat(ts).replace(tzinfo=timezone.utc))


def edition_pages(editions: DataFrame) -> DataFrame:
    """One row per edition and page kind: ``squads`` (squads_url) and ``results`` (results_url)."""
    pages = F.array(
        F.struct(F.lit("squads").alias("kind"), F.col("squads_url").alias("url")),
        F.struct(F.lit("results").alias("kind"), F.col("results_url").alias("url")),
    )
    return (editions
            .select("edition_id", "competition", "year", "label", "format", F.inline(pages))
            .select("edition_id", "kind", "url", "year", "label", "format", "competition"))


def good_fetch(c: DataFrame | None = None) -> Column:
    return (F.col("status") == 200) & F.col("html").isNotNull()


def latest_good_fetches(page_store: DataFrame, good_ids: DataFrame | None = None) -> DataFrame:
    """Per url, the good fetch (status 200, html present) with the latest time; ties: larger id.

    ``good_ids`` (one ``page_id`` per good fetch, e.g. the pages a parse pass has already read)
    replaces the good-fetch test, so the choice then reads fetch metadata only, never the html.
    """
    best = F.max(F.struct("fetched_at", "page_id"))
    if good_ids is None:
        good = page_store.where(good_fetch())
    else:
        good = page_store.select("url", "page_id", "fetched_at").join(good_ids, "page_id", "left_semi")
    return (good.groupBy("url").agg(best.alias("_b"))
            .select("url", F.col("_b.page_id").alias("page_id"), F.col("_b.fetched_at").alias("fetched_at")))


def manifest_meta(corpus: Corpus, good_ids: DataFrame | None = None) -> DataFrame:
    """Editions paired with their chosen fetches, without the page text."""
    chosen = latest_good_fetches(corpus.page_store.select("url", "page_id", "fetched_at", "status", "html"),
                                 good_ids)
    return (edition_pages(corpus.editions)
            .join(chosen, "url", "left")
            .withColumn("found", F.col("page_id").isNotNull()))


def page_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Pair every edition with the stored squads page and results page it needs.

    One row per edition and kind. The chosen fetch is the latest good fetch of the exact url (ties
    go to the larger page id); an edition whose page has no good fetch keeps its row with null
    page id, time and html. Fetches of urls no edition names are ignored.
    """
    corpus = Corpus(spark, root)
    meta = manifest_meta(corpus)
    cols = ["edition_id", "kind", "url", "year", "label", "page_id", "fetched_at", "html", "found"]
    # The page text stays where it is scanned: the chosen fetches (at most two per edition, a bound
    # checked on the editions table) are broadcast into an inner join with the page store, and the
    # editions whose page is missing are added back with null text. A left join would have to
    # broadcast or shuffle the html side instead.
    chosen = meta.where(F.col("found"))
    found = corpus.page_store.select("page_id", "html").join(chosen, "page_id").select(*cols)
    missing = meta.where(~F.col("found")).withColumn("html", F.lit(None).cast("string")).select(*cols)
    return found.unionByName(missing)


def chosen_pages(corpus: Corpus, kind: str | None = None, good_ids: DataFrame | None = None) -> DataFrame:
    """Chosen fetches of the manifest with edition context (no html), optionally of one kind."""
    meta = manifest_meta(corpus, good_ids).where(F.col("found"))
    if kind:
        meta = meta.where(F.col("kind") == kind)
    return meta.select("page_id", "edition_id", "kind", "year", "format", "competition", "label")


def missing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Editions whose squads or results page has no good stored fetch, with the fetch attempts."""
    corpus = Corpus(spark, root)
    attempts = (corpus.page_store
                .groupBy("url")
                .agg(F.count(F.lit(1)).alias("n_attempts"),
                     F.max(F.struct("fetched_at", "page_id", "status")).alias("_last")))
    return (manifest_meta(corpus).where(~F.col("found"))
            .join(attempts, "url", "left")
            .select("edition_id", "kind", "url",
                    F.coalesce(F.col("n_attempts"), F.lit(0)).cast("long").alias("n_attempts"),
                    F.col("_last.status").alias("last_status")))


def page_context(corpus: Corpus) -> DataFrame:
    """Every page that has extracted cells, tied to its edition and kind, with a ``current`` flag.

    Among the page ids of one url that have cells, the current one has the latest fetch time
    (ties: larger page id). A page id missing from the page store has no url, edition or kind and
    counts as current.
    """
    cell_pages = (corpus.squad_cells.select("page_id")
                  .unionByName(corpus.standing_cells.select("page_id"))
                  .unionByName(corpus.match_cards.select("page_id"))
                  .distinct())
    meta = corpus.page_store.select("page_id", "url", "fetched_at")
    pages = cell_pages.join(meta, "page_id", "left")
    latest = (pages.where(F.col("url").isNotNull())
              .groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("_m"))
              .select("url", F.col("_m.page_id").alias("_latest_id")))
    eds = edition_pages(corpus.editions)
    return (pages.join(latest, "url", "left")
            .join(eds, "url", "left")
            .withColumn("current", F.col("url").isNull() | (F.col("page_id") == F.col("_latest_id")))
            .select("page_id", "url", "edition_id", "kind", "current", "year", "format", "competition", "label"))


def page_editions(spark: SparkSession, root: str) -> DataFrame:
    """Tie every page that has extracted cells to its edition and page kind."""
    return page_context(Corpus(spark, root)).select("page_id", "url", "edition_id", "kind", "current")


def current_pages(corpus: Corpus, kind: str) -> DataFrame:
    """Current pages of one kind with their edition context."""
    return (page_context(corpus)
            .where(F.col("current") & (F.col("kind") == kind))
            .select("page_id", "edition_id", "year", "format", "competition", "label"))


def changed_refetches(spark: SparkSession, root: str) -> DataFrame:
    """Urls fetched well more than once, and whether the stored html changed between fetches.

    Versions are compared by a SHA-256 digest of the html, so only 32 bytes per fetch are shuffled.
    """
    store = Corpus(spark, root).page_store
    return (store.where(good_fetch())
            .groupBy("url")
            .agg(F.count(F.lit(1)).alias("n_fetches"),
                 F.count_distinct(F.sha2(F.col("html"), 256)).alias("n_versions"),
                 F.min("fetched_at").alias("first_fetch"),
                 F.max("fetched_at").alias("last_fetch"))
            .where(F.col("n_fetches") >= 2)
            .select("url", "n_fetches", "n_versions", (F.col("n_versions") > 1).alias("changed"),
                    "first_fetch", "last_fetch"))


CHANGED_SINCE = "2026-03-01T00:00:00"


def editions_changed_since(corpus: Corpus, cutoff: Column) -> DataFrame:
    """Editions with a good fetch of one of their pages at or after ``cutoff``."""
    fetches = (corpus.page_store.where(good_fetch() & (F.col("fetched_at") >= cutoff))
               .select("url", "fetched_at"))
    return (edition_pages(corpus.editions).select("edition_id", "url")
            .join(fetches, "url")
            .groupBy("edition_id")
            .agg(F.max("fetched_at").alias("latest_fetch"), F.count(F.lit(1)).alias("n_fetches")))


def changed_editions_since(spark: SparkSession, root: str) -> DataFrame:
    """Editions that have a good page fetch on or after 2026-03-01 00:00 UTC."""
    return editions_changed_since(Corpus(spark, root), utc(CHANGED_SINCE))


# ---------------------------------------------------------------------------
# Merging new fetches into a page table
# ---------------------------------------------------------------------------

FETCH_COLUMNS = ["url", "page_id", "fetched_at", "status", "html"]


def latest_per_url(fetches: DataFrame) -> DataFrame:
    """One row per url: its latest good fetch (ties: larger id), else its latest fetch.

    The winner is chosen on fixed-width keys; full rows (with html) are then kept by a join on the
    winning page id, so the aggregation never buffers page text.
    """
    key = F.struct(good_fetch().cast("int").alias("good"), F.col("fetched_at"), F.col("page_id"))
    winners = (fetches.select("url", "page_id", "fetched_at", key.alias("_k"))
               .groupBy("url").agg(F.max("_k").alias("_k"))
               .select(F.col("_k.page_id").alias("page_id")))
    # Identical copies of a fetch (the same batch merged twice) share a page id; keep one. The
    # semi-join already partitions the rows by page id, so this adds no shuffle of its own.
    return (fetches.select(*FETCH_COLUMNS).join(winners, "page_id", "left_semi")
            .dropDuplicates(["page_id"]).select(*FETCH_COLUMNS))


def merge_fetches(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of fetches into a one-row-per-url page table.

    The merge keeps, per url, the best row of table and batch together, so a failed fetch never
    replaces a good one, an older row never replaces a newer one, and applying the same batch
    again (or after a partial run) yields the same table.
    """
    return latest_per_url(table.select(*FETCH_COLUMNS).unionByName(batch.select(*FETCH_COLUMNS)))


def upsert_page_table(spark: SparkSession, table_path: str | None, batch: DataFrame, out_path: str) -> DataFrame:
    """Write ``merge(table at table_path, batch)`` to ``out_path`` and return it read back.

    ``out_path`` is written in overwrite mode and is never the input folder, so a restarted run
    simply rewrites the same result.
    """
    from matchsheet.sources.tables import PAGE_STORE

    schema = PAGE_STORE
    if table_path:
        current = spark.read.schema(schema).parquet(table_path)
    else:
        current = spark.createDataFrame([], schema)
    merged = merge_fetches(current, batch)
    merged.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(schema).parquet(out_path).select(*FETCH_COLUMNS)


UPSERT_SPLIT = "2026-04-01T00:00:00"


def page_fetch_upsert(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Build a page table from fetches before 2026-04-01, then merge the later fetches into it.

    Both steps write Parquet tables below ``work_dir`` (by default a fresh folder inside the
    session's checkpoint folder) and the merged table is returned.
    """
    store = Corpus(spark, root).page_store
    cut = utc(UPSERT_SPLIT)
    work = work_dir or f"{checkpoint_dir(spark).rstrip('/')}/page-upsert-{uuid.uuid4().hex}"
    base_path, merged_path = f"{work}/base", f"{work}/merged"
    latest_per_url(store.where(F.col("fetched_at") < cut)).write.mode("overwrite").parquet(base_path)
    return upsert_page_table(spark, base_path, store.where(F.col("fetched_at") >= cut), merged_path)


# ---------------------------------------------------------------------------
# Jobs that parse the stored html
# ---------------------------------------------------------------------------

def spread_pages(pages: DataFrame) -> DataFrame:
    """Pages as they are scanned, or dealt to as many tasks as ``spark.matchsheet.parsePartitions`` says.

    Set it for a corpus stored as a few large files, which would otherwise parse in a few tasks.
    """
    tasks = pages.sparkSession.conf.get("spark.matchsheet.parsePartitions", None)
    return pages.repartition(int(tasks)) if tasks else pages


# Page text that a Python worker is handed at once: some ten long pages.
PAGE_BATCH_BYTES = 4 << 20


def extracted(rows: DataFrame, label: str) -> DataFrame:
    """Rows that an extractor takes from pages, written once and read back.

    Pages reach the Python workers a few at a time, so what a worker holds doesn't grow with the corpus.
    """
    with arrow_batches(rows.sparkSession, PAGE_BATCH_BYTES):
        return materialize(rows, label)


# Urls that are held by every task while pages are read, some 200 MB.
MOST_URLS_HELD = 2_000_000


def needed_pages(corpus: Corpus, kinds: set[str]) -> DataFrame:
    """Good fetches (``page_id, html, kinds``) of urls that editions name as pages of ``kinds``.

    The urls go to every task, so that no html moves. Of more than MOST_URLS_HELD all good fetches are
    returned, with null kinds: parsing the others, which callers ignore, then costs less than a shuffle of all html.
    """
    good = corpus.page_store.where(good_fetch()).select("url", "page_id", "html")
    urls = (edition_pages(corpus.editions).where(F.col("kind").isin(*kinds))
            .groupBy("url").agg(F.sort_array(F.collect_set("kind")).alias("kinds")))
    if urls.count() <= MOST_URLS_HELD:
        good = good.join(F.broadcast(urls), "url")
    else:
        good = good.withColumn("kinds", F.lit(None).cast("array<string>"))
    return good.select("page_id", "html", "kinds")


def read_pages_once(corpus: Corpus, parts: tuple[str, ...] = H.ALL_PARTS) -> tuple[DataFrame, DataFrame]:
    """Parse the editions' stored pages once for the given row kinds; return the rows and the page choice.

    Only pages of the kind that holds such rows are parsed. The extracted rows (far smaller than the html)
    are written once to the checkpoint folder. The pass records every page it read, so the page choice
    scans only fetch metadata and the html column is read a single time.
    """
    good = needed_pages(corpus, {H.PART_PAGES[part] for part in parts})
    rows = extracted(H.extract_page_parts(spread_pages(good), parts), "page-parts")
    read = rows.where(F.col("part") == "page").select("page_id")
    return rows, materialize(chosen_pages(corpus, good_ids=read), "chosen-pages")


def heading_tag(year: Column) -> Column:
    return F.when(year.isin(*presets.H2_HEADING_YEARS), F.lit("h2")).otherwise(F.lit("h3"))


def page_headings(spark: SparkSession, root: str) -> DataFrame:
    """Section headings of every chosen squads page, in document order, as candidate team names.

    The level is h2 for 1934 and 1938 editions, h3 otherwise; the text loses every ``[edit]`` and
    its outer white space. Headings that are not teams are kept. Headings are extracted from the
    stored pages where they are scanned (the html is read once) and only the small heading rows
    meet the page choice.
    """
    return headings_of(Corpus(spark, root))[0]


def headings_of(corpus: Corpus) -> tuple[DataFrame, DataFrame]:
    """Section headings of the chosen squads pages (``page_id, ordinal, text``), and the page choice."""
    parts, chosen = read_pages_once(corpus, ("heading",))
    squads = (chosen.where(F.col("kind") == "squads")
              .select("page_id", heading_tag(F.col("year")).alias("tag")))
    heads = H.part_rows(parts, "heading", H.HEADINGS).join(squads, ["page_id", "tag"])
    text = tx.utrim(F.replace(F.col("text"), F.lit("[edit]"), F.lit("")))
    return heads.select("page_id", "ordinal", text.alias("text")), chosen


def page_structure_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, per stored page, the squad tables, wikitables, match boxes and layout tables."""
    store = Corpus(spark, root).page_store
    return extracted(H.profile_pages(spread_pages(store.select("page_id", "html"))), "page-profile")


def extract_html_tables(spark: SparkSession, root: str, classes: tuple[str, ...] = ("wikitable",)) -> DataFrame:
    """Every table with the requested classes in each stored page, as style, headers and row cells."""
    store = Corpus(spark, root).page_store
    return extracted(H.extract_tables(spread_pages(store.select("page_id", "html")), list(classes)), "html-tables")


def extract_match_cards(spark: SparkSession, root: str) -> DataFrame:
    """Every match box of each stored page as one row of raw field texts, in document order."""
    store = Corpus(spark, root).page_store
    return extracted(H.extract_match_cards(spread_pages(store.select("page_id", "html"))), "match-cards")
