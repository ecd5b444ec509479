"""Facts and staging tables from made-up pages, with the rows they must give."""

from __future__ import annotations

import datetime
import glob

import pytest

from matchsheet.plans import from_pages, refresh, star
from matchsheet.plans.pages import read_pages_once
from matchsheet.sources.tables import Corpus
from tests.made_up import fetch, match_box, player, squads_html, standings_html, write_corpus

RUNS = [("F16", "match_stage", 1, "Group stage", 2), ("F16", "match_group", 1, "A", 2), ("F16", "standing_group", 1, "A", 2)]
LAYOUT = """<TABLE STYLE="width:100%" cellspacing="1"><tr><td>8 June 1990<tr style="font-size:90%"><td ALIGN="RIGHT"><a>Arland</a>
<td align="center"><b>1–0</b></td><td><a>Borvia</a></td><td><a>Old Ground</a></td></tr></table>"""


def test_rosters_keep_empty_cells_null(spark, tmp_path):
    rows = [player("Al Arl"), player("", number="2"), player("Bo Arl", born="2 March 1930 (aged 28)", position=" ", club="")]
    pages = [fetch(1, "squads/1", squads_html({"Arland": rows})), fetch(2, "squads/2", squads_html({"": rows[:1]})),
             fetch(3, "results/1", standings_html(["Arland", "Borvia"]))]
    root = write_corpus(spark, tmp_path / "c", [(1, "Cup", 1958, "F16"), (2, "Cup", 2018, "F16")], pages)
    got = {(r["edition_id"], r["player"]): r for r in from_pages.roster_fact_from_pages(spark, root).collect()}
    assert set(got) == {(1, "Al Arl"), (1, "Bo Arl"), (2, "Al Arl")}
    first, second, later = got[1, "Al Arl"], got[1, "Bo Arl"], got[2, "Al Arl"]
    assert (first["position"], first["goals"], first["team_id"], first["caps"]) == ("GK", None, "ARL", 5)
    assert (second["position"], second["club"], second["birth_date"]) == (None, None, datetime.date(1930, 3, 2))
    assert (later["goals"], later["country"], later["player_id"]) == (2, None, first["player_id"])


def test_matches_of_layout_tables_and_boxes(spark, tmp_path):
    html = LAYOUT + match_box("Borvia", "2–2", "Arland", "Bo4–3Al")
    pages = [fetch(1, "results/1", html + standings_html(["Arland", "Borvia"])), fetch(2, "results/2", html)]
    root = write_corpus(spark, tmp_path / "c", [(1, "Cup", 1990, "F16"), (2, "Cup", 1998, "F16")], pages, format_runs=RUNS)
    got = from_pages.match_fact_from_pages(spark, root).orderBy("match_id").collect()
    assert [(r["edition_id"], r["home"], r["home_team_id"], r["away"], r["home_score"], r["winner"], r["match_date"]) for r in got] == [
        (1, "Arland", "ARL", "Borvia", 1, "Arland", datetime.date(1990, 6, 8)),
        (1, "Borvia", "BOR", "Arland", 2, "Borvia", datetime.date(1998, 7, 9)),
        (2, "Borvia", "BOR", "Arland", 2, "Borvia", datetime.date(1998, 7, 9))]


def test_team_dimension_adds_the_draw_without_python_workers(spark, tmp_path, capsys):
    teams = star.team_dim(spark, write_corpus(spark, tmp_path / "c", [(1, "Cup", 1958, "F16")], []))
    teams.explain()
    plan = capsys.readouterr().out
    assert "Range" in plan and "ExistingRDD" not in plan
    assert [tuple(r) for r in teams.collect()] == [("Match Drawn", "Draw", False)]


def test_refreshed_staging_equals_a_full_build(spark, tmp_path, monkeypatch):
    squad = lambda *names: squads_html({"Arland": [player(n) for n in names]})
    results = lambda score: standings_html(["Arland", "Borvia"]) + match_box("Arland", score, "Borvia")
    early = [fetch(1, "squads/1", squad("Al Arl")), fetch(2, "results/1", results("1–0")), fetch(3, "squads/2", squad("Bo Arl")),
             fetch(4, "results/2", results("1–1")), fetch(5, "squads/3", None)]
    late = [fetch(6, "squads/1", squad("Al Arl", "Cy Arl"), month=5), fetch(7, "results/1", results("1–0"), month=5),
            fetch(8, "results/2", None, month=5), fetch(9, "squads/3", squad("Di Arl"), month=5), fetch(10, "elsewhere", squad("Ed Arl"), month=5),
            fetch(11, "squads/2", squad("Too old"), day=1, month=1)]
    editions = [(i, "Cup", 1998, "F16") for i in (1, 2, 3)]
    root = write_corpus(spark, tmp_path / "c", editions, early + late[:-1], format_runs=RUNS)
    state = str(tmp_path / "state")
    got = {tuple(r) for r in refresh.refresh_changed_editions(spark, root, state).collect()}
    assert got == {(1, True, False, 2, 2, 1), (2, False, False, 1, 2, 1), (3, True, False, 1, 0, 0)}
    corpus = Corpus(spark, root)
    rows = lambda tables: {n: sorted((r.asDict() for r in t.collect()), key=str) for n, t in tables.items()}
    full, files = rows(from_pages.staging_from_pages(corpus)), set(glob.glob(f"{state}/*/run=*/*.parquet"))
    assert rows(refresh.staging_tables(corpus, state)) == full
    # The same fetches and older ones change nothing, and neither does a run that stops before its end.
    again = corpus.page_store.unionByName(spark.createDataFrame([(0, *late[-1][1:])], corpus.page_store.schema))
    assert refresh.refresh_staging(corpus, again, state).count() == 0
    newest = spark.createDataFrame([fetch(20, "squads/2", squad("Flo Arl"), month=6)], corpus.page_store.schema)
    real = refresh.staging_from_pages

    def stops(part):
        tables = real(part)
        return {"rosters": tables["rosters"], "standings": None}

    monkeypatch.setattr(refresh, "staging_from_pages", stops)
    with pytest.raises(AttributeError):
        refresh.refresh_staging(corpus, newest, state)
    monkeypatch.undo()
    assert rows(refresh.staging_tables(corpus, state)) == full
    assert [tuple(r) for r in refresh.refresh_staging(corpus, newest, state).collect()] == [(2, "squads")]
    assert [r["player"] for r in refresh.staging_tables(corpus, state)["rosters"].where("edition_id = 2").collect()] == ["Flo Arl"]
    assert files <= set(glob.glob(f"{state}/*/run=*/*.parquet"))


def test_a_page_gives_only_the_rows_it_is_named_for(spark, tmp_path):
    pages = [fetch(1, "squads/1", squads_html({"Arland": [player("Al Arl")]})), fetch(2, "results/1", standings_html(["Arland", "Borvia"]))]
    root = write_corpus(spark, tmp_path / "c", [(1, "Cup", 1998, "F16")], pages)
    parts, _ = read_pages_once(Corpus(spark, root))
    assert sorted(map(tuple, parts.select("page_id", "part").collect())) == [
        (1, "page"), (1, "squad"), (2, "page"), (2, "table"), (2, "table")]


def test_fact_differences_read_every_page_once(spark, tmp_path, monkeypatch):
    pages = [fetch(1, "squads/1", squads_html({"Arland": [player("Al Arl")]})),
             fetch(2, "results/1", standings_html(["Arland", "Borvia"]) + match_box("Borvia", "2–2", "Arland"))]
    root = write_corpus(spark, tmp_path / "c", [(1, "Cup", 1998, "F16")], pages, format_runs=RUNS)
    reads = []
    monkeypatch.setattr(from_pages, "read_pages_once", lambda *a: reads.append(a) or read_pages_once(*a))
    got = from_pages.fact_path_differences(spark, root).select("fact", "edition_id", "n_cells", "n_pages").collect()
    assert sorted(map(tuple, got)) == [("match", 1, 0, 1), ("roster", 1, 0, 1)] and len(reads) == 1
