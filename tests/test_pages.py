"""Page choice on a made-up corpus: missing pages, failed and repeated fetches, unreferenced urls."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

import pytest
from pyspark.sql import functions as F

from matchsheet.operators import html as H
from matchsheet.plans.pages import extract_match_cards, missing_pages, page_manifest, read_pages_once
from matchsheet.sources.tables import Corpus, table_path
from tests.made_up import write_corpus

UTC = dt.timezone.utc


def _corpus() -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up editions and urls.
    editions = pa.table({
        "edition_id": pa.array([1, 2], pa.int64()), "competition": ["Cup", "Cup"],
        "year": pa.array([1930, 1934], pa.int32()), "label": ["Arland 1930", "Borvia 1934"],
        "team_count": pa.array([16, 16], pa.int32()), "format": ["F16", "F16"],
        "squads_url": ["u/s1", "u/s2"], "results_url": ["u/r1", "u/r2"],
    })
    ts = pa.timestamp("us", tz="UTC")
    page_store = pa.table({
        "page_id": pa.array([10, 11, 12, 13, 14, 15], pa.int64()),
        "url": ["u/s1", "u/s1", "u/r1", "u/s2", "u/r2", "u/other"],
        "fetched_at": pa.array([dt.datetime(2026, 1, d, tzinfo=UTC) for d in (1, 2, 1, 1, 3, 1)], ts),
        "status": pa.array([200, 200, 200, 404, 200, 200], pa.int32()),
        "html": ["<p>old</p>", "<p>new</p>", "<p>r1</p>", None, None, "<p>x</p>"],
    })
    pq.write_table(editions, os.path.join(root, "editions.parquet"))
    pq.write_table(page_store, os.path.join(root, "page_store.parquet"))
    return root


def test_manifest_keeps_editions_whose_page_is_missing(spark):
    rows = {(r.edition_id, r.kind): r for r in page_manifest(spark, _corpus()).collect()}
    assert set(rows) == {(1, "squads"), (1, "results"), (2, "squads"), (2, "results")}
    assert (rows[(1, "squads")].page_id, rows[(1, "squads")].html, rows[(1, "squads")].found) == (11, "<p>new</p>", True)
    assert rows[(1, "results")].page_id == 12
    for key in [(2, "squads"), (2, "results")]:
        assert (rows[key].page_id, rows[key].html, rows[key].found, rows[key].fetched_at) == (None, None, False, None)
        assert rows[key].year == 1934 and rows[key].label == "Borvia 1934"


def test_missing_pages_report_attempts(spark):
    got = sorted((r.edition_id, r.kind, r.n_attempts, r.last_status) for r in missing_pages(spark, _corpus()).collect())
    assert got == [(2, "results", 1, 200), (2, "squads", 1, 404)]


def _batch_rows(pages, *_):
    """In place of an extractor: how many pages each Arrow batch holds, as ``part``."""
    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"page_id": [0], "part": [str(batch.num_rows)]})

    return pages.mapInArrow(count, "page_id long, part string")


@pytest.fixture
def long_pages(spark):
    """24 made-up pages of 2 MB in one partition."""
    return spark.range(24, numPartitions=1).select(
        F.col("id").alias("page_id"), F.lit("squads/1").alias("url"), F.timestamp_seconds("id").alias("fetched_at"),
        F.lit(200).alias("status"), F.repeat(F.lit("x"), 2 << 20).alias("html"))


def test_page_jobs_hand_few_pages_to_python_at_once(spark, tmp_path, monkeypatch, long_pages):
    monkeypatch.setattr(H, "extract_page_parts", _batch_rows)
    corpus = Corpus(spark, write_corpus(spark, tmp_path / "c", [(1, "Cup", 1998, "F32")], [])).with_pages(long_pages)
    sizes = [int(row.part) for row in read_pages_once(corpus, ("squad",))[0].collect()]
    assert sum(sizes) == 24 and max(sizes) <= 3


def test_match_boxes_are_read_from_few_pages_at_once(spark, tmp_path, monkeypatch, long_pages):
    monkeypatch.setattr(H, "extract_match_cards", _batch_rows)
    long_pages.write.parquet(table_path(str(tmp_path), "page_store"))
    sizes = [int(row.part) for row in extract_match_cards(spark, str(tmp_path)).collect()]
    assert sum(sizes) == 24 and max(sizes) <= 3
