"""Small corpora of made-up tournament pages for tests."""

from __future__ import annotations

from datetime import datetime, timezone

from matchsheet.sources.tables import SCHEMAS, table_path

HEADER = ("No.", "Pos.", "Player", "Date of birth (age)", "Caps", "Goals", "Club")


def fetch(page_id, url, html, day=1, month=1):
    return page_id, url, datetime(2026, month, day, tzinfo=timezone.utc), 200 if html is not None else 404, html


def player(name, born="1 March 1930 (aged 28)", number="1", position="GK", goals="2", club="FC"):
    return number, position, name, born, "5", goals, club


def squads_html(teams, tag="h3", header=HEADER):
    """Squads page of ``{team: rows}``; end tags of cells and rows are left out, as browsers allow."""
    table = lambda rows: ('<table class="sortable wikitable plainrowheaders"><tr>' + "".join(f"<th>{h}" for h in header)
                          + "".join("<tr>" + "".join(f"<td>{c}" for c in row) for row in rows) + "</table>")
    return "".join(f"<{tag}>{team}[edit]</{tag}>{table(rows)}" for team, rows in teams.items())


def match_box(home, score, away, shootout=None):
    goals = '<tr class="fgoals"><td></td></tr>' + (f'<tr class="fgoals"><td>{shootout}</td></tr>' if shootout else "")
    return ('<div itemscope itemtype="http://schema.org/SportsEvent" class="footballbox"><div class="fleft"><div class="fdate">9 July 1998</div></div>'
            f'<table><tr><th class="fhome">{home}</th><th class="fscore">{score}</th><th class="faway">{away}</th></tr>{goals}</table></div>')


def standings_html(teams):
    head = "".join(f"<th>{h}</th>" for h in ("Pos", "Team", "Pld", "W", "D", "L", "GF", "GA", "GD", "Pts", "Qualification"))
    rows = "".join(f"<tr><td>{i + 1}</td><td>{t}</td>" + "<td>0</td>" * 8 + "<td></td></tr>" for i, t in enumerate(teams))
    return f'<table class="wikitable" style="text-align: center"><tr>{head}</tr>{rows}</table>'


def write_corpus(spark, root, editions, fetches, **tables):
    """A corpus folder. ``editions`` are ``(edition_id, competition, year, format)``; pages are ``squads/<id>`` and ``results/<id>``."""
    rows = [(i, comp, year, f"Host {year}", 16, form, f"squads/{i}", f"results/{i}") for i, comp, year, form in editions]
    given = {"editions": rows, "page_store": fetches} | tables
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(given.get(name, []), schema).write.parquet(table_path(str(root), name))
    return str(root)
