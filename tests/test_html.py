"""HTML extractors: page shapes rendered here, malformed markup, and the Spark wrappers."""

from __future__ import annotations

import gc
import sys
import tracemalloc

import pyarrow as pa
import pytest

from matchsheet.operators import html as H

# Invented team, player and venue names, made up for the test.
SQUAD_PAGE = """<html><body><h2>Squads</h2>
<h3>Arland[edit]</h3>
<table class="sortable wikitable plainrowheaders">
<tr><th>No.</th><th>Pos.</th><th>Player</th><th>Date of birth (age)</th><th>Caps[1]</th><th>Club</th></tr>
<tr><td>—</td><td><span style="display:none">1</span>GK</td><th>René De Valk (c)</th>
<td><span style="display:none">(1904-03-07)</span>7&nbsp;March 1904 (aged 26)</td><td>12*</td><td>Port FC</td></tr>
<tr><td>2</td><td>DF</td><th>Jo Mol</th><td>1904</td><td></td><td>Mill FC
</table>
<h3>Borvia[edit]</h3>
<table class="wikitable sortable plainrowheaders extra">
<thead><tr><th>No.</th><th>Pos.</th><th>Player</th></tr></thead>
<tbody><tr><td>1</td><td>GK</td><th>Tiko</th></tr></tbody>
</table>
<h3>Statistics[edit]</h3>
<table class="wikitable"><tr><th>x</th></tr><tr><td>1</td></tr></table>
<script>var s = "</p><table>";</script>
</body></html>"""

STANDINGS_PAGE = """<table class="wikitable" style="text-align: center">
<tr><th>Pos</th><th>Team<span>vte</span></th><th>Pld</th><th>W</th><th>D</th><th>L</th>
<th>GF</th><th>GA</th><th>GD</th><th>Pts</th><th>Qualification</th></tr>
<tr><td>1</td><th>Arland (H)</th><td>2</td><td>2</td><td>0</td><td>0</td><td>5</td><td>1</td><td>+4</td><td>4</td>
<td rowspan="2">Advance to knockout stage</td></tr>
<tr><td>2</td><th>Arlesia</th><td>2</td><td>1</td><td>0</td><td>1</td><td>2</td><td>2</td><td>0</td><td>2[a]</td></tr>
<tr><td>3</td><th>Borvia</th><td>2</td><td>0</td><td>0</td><td>2</td><td>0</td><td>4</td><td>−4</td><td>0</td><td></td></tr>
</table>
<table class="wikitable"><tr><th>Grp</th><th>Venue</th></tr><tr><td>A</td><td>North Park</td></tr></table>"""

CARD_PAGE = """<div itemscope itemtype="http://schema.org/SportsEvent" class="footballbox">
<div class="fleft"><div class="fdate">9&nbsp;July 1998<span style="display:none">(1998-07-09)</span></div>
<div class="ftime">21:00 CEST</div></div>
<table><tr><th class="fhome">Arland</th><th class="fscore">1–1 (a.e.t.)</th><th class="faway">Borvia</th></tr>
<tr class="fgoals"><td>Valk 12'</td><td></td><td>Tiko 80'</td></tr>
<tr class="fgoals"><td>Valk</td><th>4–3</th><td>Tiko</td></tr></table>
<div class="fright"><div itemprop="location"><span><a>North Park</a>, <a>Portby</a></span></div>
<div>Attendance: 41,300[7]</div><div>Referee: Jo Marsh (Corvia)</div></div>
</div>
<div itemscope itemtype="http://schema.org/SportsEvent" class="footballbox">
<div class="fleft"><div class="fdate">10 July 1998</div></div>
<table><tr><th class="fhome">Corvia</th><th class="fscore">w/o</th><th class="faway">Arlesia</th></tr></table>
<div class="fright"></div>
</div>
<div class="footballbox">not an event</div>"""

LAYOUT_PAGE = """<table style="width:100%" cellspacing="1">
<tr><td>9 June 1990</td></tr>
<tr style="font-size:90%"><td align="right"><a>Arland</a></td><td align="center"><b>2–0</b></td>
<td><span><a>Borvia</a></span></td><td><a>North Park</a>, <a>Portby</a></td></tr>
<tr style="font-size:90%"><td align="right"><a>Arlesia</a></td><td align="center"><b>1–1</b></td>
<td><span><a>Corvia</a></span></td><td><a>Mill Road</a></td></tr>
<tr style="font-size:90%"><td>short row</td></tr>
</table>
<table style="width:100%"><tr><td>not a layout table</td></tr></table>"""


def test_squad_tables_with_headings_hidden_text_and_unclosed_cells():
    rows = list(H.page_squad_tables(SQUAD_PAGE))
    assert [(r["table_idx"], r["row_idx"], r["heading_h3"]) for r in rows] == [
        (0, 0, "Arland[edit]"), (0, 1, "Arland[edit]"), (1, 0, "Borvia[edit]")]
    assert rows[0]["headers"] == ["No.", "Pos.", "Player", "Date of birth (age)", "Caps[1]", "Club"]
    assert rows[0]["cells"] == ["—", "GK", "René De Valk (c)", "7 March 1904 (aged 26)", "12*", "Port FC"]
    assert rows[1]["cells"][4] in (None, "")
    assert rows[1]["cells"][5].strip() == "Mill FC"
    assert rows[2]["headers"] == ["No.", "Pos.", "Player"] and rows[2]["heading_h2"] == "Squads"


def test_standings_table_rows_keep_span_short_rows_and_joined_header_text():
    rows = list(H.page_tables(STANDINGS_PAGE, ["wikitable"]))
    assert [(r["table_idx"], r["row_idx"]) for r in rows] == [(0, 0), (0, 1), (0, 2), (1, 0)]
    assert rows[0]["headers"][1] == "Teamvte"
    assert rows[0]["table_style"] == "text-align: center" and rows[3]["table_style"] is None
    assert len(rows[0]["cells"]) == 11 and len(rows[1]["cells"]) == 10
    assert rows[1]["cells"][9] == "2[a]" and rows[2]["cells"][8] == "−4"


def test_match_cards_fields_and_missing_optional_fields():
    cards = list(H.page_match_cards(CARD_PAGE))
    assert len(cards) == 2
    first, second = cards
    assert first["date_text"].replace(" ", " ") == "9 July 1998(1998-07-09)"
    assert first["time_text"] == "21:00 CEST"
    assert (first["home"], first["score"], first["away"]) == ("Arland", "1–1 (a.e.t.)", "Borvia")
    assert first["goal_rows"][1] == "Valk4–3Tiko"
    assert first["location_links"] == ["North Park", "Portby"]
    assert first["attendance_text"] == "Attendance: 41,300[7]"
    assert first["referee_text"] == "Referee: Jo Marsh (Corvia)"
    assert second["card_idx"] == 1 and second["time_text"] is None and second["goal_rows"] == []
    assert second["location_links"] == [] and second["referee_text"] is None


def test_layout_rows_dates_and_matches():
    rows = list(H.page_layout_rows(LAYOUT_PAGE))
    assert [r["kind"] for r in rows] == ["date", "match", "match"]
    assert rows[0]["date_text"] == "9 June 1990"
    assert (rows[1]["home"], rows[1]["score"], rows[1]["away"]) == ("Arland", "2–0", "Borvia")
    assert rows[1]["venue_links"] == ["North Park", "Portby"]
    assert rows[2]["venue_links"] == ["Mill Road"]


def test_profile_counts_elements_by_class_token():
    page = SQUAD_PAGE + STANDINGS_PAGE + CARD_PAGE + LAYOUT_PAGE
    assert H.page_profile(page) == {"n_squad_tables": 2, "n_wikitables": 5, "n_cards": 2, "n_layout_tables": 1}


def test_extractors_run_as_spark_jobs(spark):
    pages = spark.createDataFrame([(1, SQUAD_PAGE), (2, CARD_PAGE), (3, None)], "page_id long, html string")
    squads = H.extract_squad_tables(pages).collect()
    assert {(r.page_id, r.table_idx, r.row_idx) for r in squads} == {(1, 0, 0), (1, 0, 1), (1, 1, 0)}
    cards = H.extract_match_cards(pages).orderBy("card_idx").collect()
    assert [(r.page_id, r.card_idx, r.home) for r in cards] == [(2, 0, "Arland"), (2, 1, "Corvia")]
    heads = H.extract_headings(pages, ("h3",)).orderBy("ordinal").collect()
    assert [r.text for r in heads] == ["Arland[edit]", "Borvia[edit]", "Statistics[edit]"]


def test_single_pass_parts_equal_the_single_purpose_extractors():
    page = SQUAD_PAGE + STANDINGS_PAGE + CARD_PAGE + LAYOUT_PAGE
    parts = list(H.page_parts(page))
    assert parts[0] == {"part": "page"}

    def strip(rows):
        return [{k: v for k, v in r.items() if k != "part"} for r in rows]

    assert strip(p for p in parts if p["part"] == "squad") == list(H.page_squad_tables(page))
    assert strip(p for p in parts if p["part"] == "table") == list(H.page_tables(page, ["wikitable"]))
    assert strip(p for p in parts if p["part"] == "card") == list(H.page_match_cards(page))
    assert strip(p for p in parts if p["part"] == "layout") == list(H.page_layout_rows(page))


def test_single_pass_extractor_as_a_spark_job(spark):
    pages = spark.createDataFrame([(7, SQUAD_PAGE + CARD_PAGE)], "page_id long, html string")
    parts = H.extract_page_parts(pages)
    counts = {r.part: r["count"] for r in parts.groupBy("part").count().collect()}
    assert counts == {"page": 1, "squad": 3, "table": 4, "card": 2}
    cards = H.part_rows(parts, "card", H.CARDS)
    assert cards.columns == H.CARDS.fieldNames() and cards.count() == 2


def _cells(html: str) -> list[list[str]]:
    return [[c.strip() for c in row["cells"]] for row in H.page_tables(html, ["wikitable"])]


@pytest.mark.parametrize("body", [
    "<tr><td>1</td><td>GK</td><th>Ann</th></tr><tr><td>2</td><td>DF</td><th>Bo</th></tr>",
    "<tr><td>1<td>GK<th>Ann<tr><td>2<td>DF<th>Bo",
    "<tr><td><p>1<td><div>GK<th><span>Ann<tr><td>2<td>DF<th>Bo",
    "<tr><td>1</div></td><td>GK</p></td><th>Ann</li></th></tr><tr><td>2</span></td><td>DF</td><th>Bo</th></tr>",
])
def test_omitted_and_stray_end_tags_keep_every_row(body):
    # Made-up markup: each form must give the rows of the clean one.
    assert _cells(f'<div><table class="wikitable">{body}</table></div>') == [["1", "GK", "Ann"], ["2", "DF", "Bo"]]


def test_an_unclosed_heading_ends_at_the_next_one():
    # Made-up headings, the first without its end tag and the last with another level's.
    found = list(H.page_headings("<h3>Arland<h3>Borvia</h2><p>text</p><h3>Corvia</h3>"))
    assert [h["text"] for h in found] == ["Arland", "Borvia", "Corvia"]


def test_layout_rows_of_upper_case_markup():
    # A made-up results page: a date row, a match row and a row that is neither.
    html = ('<TABLE STYLE="width: 100%" CELLSPACING="1"><TR><TD> 8 June 1990 </TD></TR>'
            '<TR STYLE="font-size:90%"><TD ALIGN="right"><A>Arland</A></TD><TD ALIGN="center"><B>1-0</B></TD>'
            '<TD><SPAN><A>Borvia</A></SPAN></TD><TD><A>Park</A>, <A>Town</A></TD></TR>'
            '<TR STYLE="font-size:90%"><TD>note</TD></TR></TABLE>')
    assert list(H.page_layout_rows(html)) == [
        {"row_idx": 0, "kind": "date", "date_text": "8 June 1990", "home": None, "score": None, "away": None,
         "venue_links": []},
        {"row_idx": 1, "kind": "match", "date_text": None, "home": "Arland", "score": "1-0", "away": "Borvia",
         "venue_links": ["Park", "Town"]}]


def test_pages_are_freed_without_the_garbage_collector():
    gc.disable()
    try:
        root = H.parse_html("<table class='wikitable'><tr><td>1</td></tr></table>" * 3)
        gc.collect()
        del root
        assert gc.collect() == 0
    finally:
        gc.enable()


def test_page_batches_become_strings_page_by_page():
    page = "<h2>Été – 1</h2>" + "<p>– text</p>" * 100_000
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(40)), "html": [page] * 40})
    tracemalloc.start()
    try:
        rows = sum(b.num_rows for b in H._flat_mapper(H.HEADINGS, lambda html: [{"tag": "h2", "text": html[4:11]}])(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 40 and peak < 5 * sys.getsizeof(page)


@pytest.mark.parametrize("items", [
    "<li>a <i>b</i> &amp; <a href='/x'>c</a></li><li id=\"n\"><cite>d <b>e</b></cite></li>",
    "<li><i>open</li><li>after</i></li>", "<li>a<li>b</li>", "<li><a title=\"x>y\">z</a></li>", "<li><table><tr><td>t</td></tr></table></li>"])
def test_list_items_read_late_give_the_same_tree(items):
    # Made-up lists, some of them with tags left open.
    def tree(node):
        return node if isinstance(node, str) else (node.tag, node.attrs, [tree(c) for c in node.children])

    html = f"<div><i>x<ul><li>first{items} <li>last</li></ul>y</div>z"
    assert tree(H.parse_html(html)) == tree(H.parse_html(html, read_lists=True))
