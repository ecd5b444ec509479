"""The latest-fetch stream survives a restart, ignores late older rows and equals the batch merge."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from matchsheet.plans.pages import FETCH_COLUMNS, latest_per_url
from matchsheet.sources.tables import PAGE_STORE
from matchsheet.streaming.page_fetch import page_fetch_stream_latest, read_latest_fetches, start_latest_fetch_stream

UTC = dt.timezone.utc
ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC")),
                   ("status", pa.int32()), ("html", pa.string())])


def _write(folder: str, name: str, rows: list[tuple]) -> None:
    cols = list(zip(*rows))
    pq.write_table(pa.table([list(c) for c in cols], schema=ARROW), os.path.join(folder, name))


def _t(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day, tzinfo=UTC)


def test_stream_restart_late_rows_and_batch_equivalence(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "in")
    os.makedirs(src)
    # Made-up fetches: url a fetched well, url b failed at first.
    first = [(1, "a", _t(5), 200, "<p>a1</p>"), (2, "b", _t(6), 404, None)]
    _write(src, "f1.parquet", first)
    table, checkpoint = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    start_latest_fetch_stream(spark, src, table, checkpoint).awaitTermination()
    got = {r.url: r.page_id for r in read_latest_fetches(spark, table).collect()}
    assert got == {"a": 1, "b": 2}

    # After a stop: a late, older good fetch of a; a good fetch of b; a repeated copy of fetch 1;
    # a newer failed fetch of a, which must not replace the good one.
    second = [(3, "a", _t(2), 200, "<p>a0</p>"), (4, "b", _t(7), 200, "<p>b</p>"),
              (1, "a", _t(5), 200, "<p>a1</p>"), (5, "a", _t(9), 404, None)]
    _write(src, "f2.parquet", second)
    start_latest_fetch_stream(spark, src, table, checkpoint).awaitTermination()
    rows = read_latest_fetches(spark, table).collect()
    assert sorted((r.url, r.page_id) for r in rows) == [("a", 1), ("b", 4)]

    everything = spark.createDataFrame(first + second, PAGE_STORE.simpleString())
    expected = latest_per_url(everything.select(*FETCH_COLUMNS)).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, expected))


def test_page_table_may_be_one_file_or_a_folder_of_part_files(spark):
    # Made-up fetches, in two part files or in one file.
    rows = [(1, "a", _t(5), 200, "<p>a1</p>"), (2, "b", _t(6), 404, None), (3, "a", _t(6), 200, "<p>a2</p>")]
    one, parts = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    _write(one, "page_store.parquet", rows)
    os.makedirs(os.path.join(parts, "page_store.parquet"))
    _write(parts, "page_store.parquet/part-0.parquet", rows[:2])
    _write(parts, "page_store.parquet/part-1.parquet", rows[2:])
    for root in (one, parts):
        got = page_fetch_stream_latest(spark, root).collect()
        assert sorted((r.url, r.page_id) for r in got) == [("a", 3), ("b", 2)]
