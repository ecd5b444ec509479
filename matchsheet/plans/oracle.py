"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file holds the body of one job's query; ``sql/_prelude.sql`` holds the
shared definitions (pages of each edition, current pages, de-duplicated cells, labelled cards).
Tests run each query against the same Parquet tables registered as views and compare the rows
with the Spark job of the same name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = (SQL_DIR / "_prelude.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The full DuckDB query of one job: shared definitions followed by the job's body."""
    return PRELUDE + "\n" + (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


ORACLE_SQL: dict[str, str] = {
    p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")
}
# Merging later fetches into a page table and folding a stream of fetches both end, once every
# fetch is in, at the latest good fetch of each url.
LATEST_FETCH = ORACLE_SQL.pop("latest_fetch_per_url")
ORACLE_SQL["page_fetch_upsert"] = LATEST_FETCH
ORACLE_SQL["page_fetch_stream_latest"] = LATEST_FETCH
