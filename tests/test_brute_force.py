"""Jobs without reference SQL, checked against brute-force recomputations and the other input path."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from matchsheet.plans import from_pages, squads, standings
from matchsheet.plans.squads import cleaned_squads
from matchsheet.sources.tables import Corpus


def _folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_approximate_distinct_players_within_five_percent(spark):
    root = _folder("sf0.01")
    approx = {r.competition: r.n_players_approx for r in squads.approx_distinct_players(spark, root).collect()}
    rows = cleaned_squads(Corpus(spark, root)).where(F.col("player").isNotNull())
    exact = Counter(r.competition for r in rows.select("competition", "player", "birth_date").distinct().collect())
    assert set(approx) == set(exact)
    for competition, n in exact.items():
        assert abs(approx[competition] - n) <= 0.05 * n


def test_player_careers_equal_a_pandas_recomputation(spark):
    root = _folder("sf0.001")
    got = squads.player_careers(spark, root).toPandas()
    rows = squads.clean_squad_cells(spark, root).where(F.col("player").isNotNull()).toPandas()
    rows["born"] = rows["birth_date"].astype("string").fillna("<none>")
    want = rows.groupby(["player", "born"]).agg(
        n_editions=("edition_id", "nunique"), n_countries=("country", "nunique"),
        n_competitions=("competition", "nunique"), first_year=("year", "min"), last_year=("year", "max"))
    got["born"] = got["birth_date"].astype("string").fillna("<none>")
    got = got.set_index(["player", "born"]).sort_index()
    want = want.sort_index()
    assert list(got.index) == list(want.index)
    for col in ["n_editions", "n_countries", "n_competitions", "first_year", "last_year"]:
        assert got[col].astype("int64").tolist() == want[col].astype("int64").tolist(), col


def _rows(df, page_ids):
    return Counter(repr(tuple(r)) for r in df.where(F.col("page_id").isin(page_ids)).collect())


def test_rows_extracted_from_pages_equal_the_given_cells(spark):
    # The pre-extracted cell tables of a regular corpus were taken from the same stored pages, so on
    # every page both paths read, cleaning the page's own rows must give the cleaned cell rows. (The
    # odd corpus alters its cell tables on purpose, so it is not used here.)
    for corpus in ("sf0.001",):
        root = _folder(corpus)
        pairs = [(from_pages.rosters_from_pages(spark, root), squads.clean_squad_cells(spark, root)),
                 (from_pages.standings_from_pages(spark, root),
                  standings.clean_standing_cells(spark, root).select(
                      *from_pages.standings_from_pages(spark, root).columns))]
        for pages_path, cells_path in pairs:
            assert pages_path.columns == cells_path.columns
            common = sorted({r.page_id for r in pages_path.select("page_id").distinct().collect()}
                            & {r.page_id for r in cells_path.select("page_id").distinct().collect()})
            assert common, corpus
            assert _rows(pages_path, common) == _rows(cells_path, common), corpus
