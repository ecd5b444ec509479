"""Extract rows from stored HTML pages.

Each extractor is a narrow Spark job: ``mapInArrow`` hands Arrow batches of ``(page_id, html)``
to a Python worker, which parses one page at a time and emits plain rows tagged with ``page_id`` and
document-order ordinals. Nothing is shuffled, so the HTML never leaves the task that scanned it; callers
join the (much smaller) extracted rows to page choices afterwards.

The DOM helper below only builds what the extractors need: elements with attributes, children and
text, with the implied end tags of table rows, cells, paragraphs, list items and headings. Unclosed
tags are closed at the end of their parent, an end tag closes nothing beyond its table cell, and
``<script>``/``<style>`` bodies are text, so a ``</p>`` inside a script cannot break the tree. Most of a
long page is lists of references and links; their items stay unread until their text or elements are asked for.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Start tags that close an open element of the listed kinds, stopping at the listed boundaries.
IMPLIED_CLOSE = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"table", "tbody", "thead", "tfoot"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "li": ({"li"}, {"ul", "ol"}),
    "p": ({"p"}, {"div", "td", "th", "li", "table", "body"}),
}

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TABLE_TAGS = {"table", "thead", "tbody", "tfoot", "tr", "td", "th"}
# What an end tag inside a cell can't reach past.
CELL_ENDS = {"td", "th", "table"}


# A tag with its attributes, a comment, or another declaration. A quoted value may hold any character. A start tag
# takes text and end tag along if nothing else comes between.
TOKEN = re.compile(r"""<(/)?([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>(?(1)|(?:([^<]*+)</\2>)?+)"""
                   r"""|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+""")

# Whole list items, one after another, that hold text and closed inline elements up to two deep. Their tags open
# and close nothing outside, so they can be read on their own.
INLINE_TAGS = "a abbr b bdi cite code em i q small span strong sub sup u var".split()
_START = rf"""({'|'.join(INLINE_TAGS)})(?=[\s>])(?:[^<>="'/]++|="[^"<>]*+")*+>"""
_ITEM = (r"""<li(?=[\s>])(?:[^<>="'/]++|="[^"<>]*+")*+>"""
         rf"(?:[^<]++|<{_START}(?:[^<]++|<{_START}[^<]*+</\%d>)*+</\%d>)*+</li>")
LIST_ITEMS = re.compile(_ITEM % (2, 1) + rf"(?:\s*+{_ITEM % (4, 3)})*+")
UNREAD_TAGS = frozenset(["li", *INLINE_TAGS])

RAW_TEXT_ENDS = {tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I) for tag in ("script", "style")}


class Unread(str):
    """Markup of whole list items."""


class Element:
    """Part of a page. It doesn't know its parent, so that a page's memory is free as soon as the page is done."""

    __slots__ = ("tag", "_children", "_unread", "_markup", "_attrs")

    def __init__(self, tag: str, markup: str):
        self.tag = tag
        self._children: list[Element | str] = []
        self._unread = False
        self._markup = markup
        self._attrs: dict[str, str] | None = None

    @property
    def children(self) -> list[Element | str]:
        """Child elements and texts in document order."""
        if self._unread:
            self._children = [c for child in self._children
                              for c in (parse_html(child, read_lists=True)._children if isinstance(child, Unread) else (child,))]
            self._unread = False
        return self._children

    @property
    def attrs(self) -> dict[str, str]:
        """Attributes by lower-case name; read only when asked for, as most elements never are."""
        if self._attrs is None:
            found = ATTRIBUTE.findall(self._markup) if self._markup else ()
            self._attrs = {name.lower(): unescape(a or b or c) for name, a, b, c in found}
        return self._attrs

    @property
    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    @property
    def hidden(self) -> bool:
        if "style" not in self._markup.lower():
            return False
        style = (self.attrs.get("style") or "").replace(" ", "").lower()
        return "display:none" in style

    def elements(self, *tags: str) -> Iterator[Element]:
        """Descendant elements in document order (not including self), of all kinds or of ``tags``."""
        read = not tags or not UNREAD_TAGS.isdisjoint(tags)
        stack = [self]
        while stack:
            node = stack.pop()
            if node is not self and (not tags or node.tag in tags):
                yield node
            stack.extend(c for c in reversed(node.children if read else node._children) if isinstance(c, Element))

    def find_all(self, tag: str, classes: set[str] | None = None) -> list[Element]:
        return [e for e in self.elements(tag) if not classes or classes <= e.classes]

    def find(self, tag: str, classes: set[str] | None = None) -> Element | None:
        return next((e for e in self.elements(tag) if not classes or classes <= e.classes), None)

    def child_elements(self, tag: str | None = None) -> list[Element]:
        return [c for c in self.children if isinstance(c, Element) and (tag is None or c.tag == tag)]

    def text_nodes(self, skip_hidden: bool = False) -> Iterator[str]:
        stack: list[Element | str] = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            elif not (skip_hidden and node.hidden):
                stack.extend(reversed(node.children))

    def text(self, skip_hidden: bool = False) -> str:
        """All descendant text joined with no separator."""
        if len(self.children) == 1 and isinstance(self.children[0], str):
            return self.children[0]
        return "".join(self.text_nodes(skip_hidden))

    def stripped_text(self, sep: str = "") -> str:
        """Each text node trimmed, empty ones dropped, joined by ``sep``."""
        return sep.join(t.strip() for t in self.text_nodes() if t.strip())


def _close(stack: list[Element], tags: set[str], boundaries: set[str], outermost: bool) -> None:
    """Close an open element of ``tags`` and all inside it, looking no further up than a boundary."""
    found = None
    for i in range(len(stack) - 1, 0, -1):
        tag = stack[i].tag
        if tag in tags:
            found = i
            if not outermost:
                break
        elif tag in boundaries:
            break
    if found is not None:
        del stack[found:]


def _end(stack: list[Element], tag: str) -> None:
    if stack[-1].tag == tag:
        stack.pop()
    elif tag in HEADING_TAGS:
        _close(stack, HEADING_TAGS, CELL_ENDS, outermost=False)
    else:
        _close(stack, {tag}, {"table"} if tag in TABLE_TAGS else CELL_ENDS, outermost=False)


def parse_html(html: str, read_lists: bool = False) -> Element:
    """The page as a tree. Whatever is no tag, comment or declaration is text.

    Plain list items are read when they are asked for, or at once with ``read_lists``.
    """
    root = Element("#document", "")
    stack, at = [root], 0
    while token := TOKEN.search(html, at):
        start, end = token.span()
        closing, tag, markup, text = token.groups()
        if start > at:
            before = html[at:start]
            stack[-1]._children.append(unescape(before) if "&" in before else before)
        at = end
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            if len(stack) > 1:
                _end(stack, tag)
            continue
        if text is not None and (tag in VOID_TAGS or tag in RAW_TEXT_ENDS or markup.endswith("/")):
            text, at = None, token.end(3) + 1
        if markup.endswith("/"):
            stack[-1]._children.append(Element(tag, markup))
            continue
        if tag in HEADING_TAGS:
            _close(stack, HEADING_TAGS, CELL_ENDS, outermost=True)
        elif tag in IMPLIED_CLOSE:
            _close(stack, *IMPLIED_CLOSE[tag], outermost=True)
        parent = stack[-1]
        if tag == "li" and not read_lists and (items := LIST_ITEMS.match(html, start)):
            parent._children.append(Unread(items[0]))
            parent._unread = True
            at = items.end()
            continue
        element = Element(tag, markup)
        parent._children.append(element)
        if text is not None:
            if text:
                element._children.append(unescape(text) if "&" in text else text)
            continue
        if tag in RAW_TEXT_ENDS:
            body, at = at, RAW_TEXT_ENDS[tag].search(html, at).start()
            if at > body:
                element._children.append(html[body:at])
        if tag not in VOID_TAGS:
            stack.append(element)
    if at < len(html):
        stack[-1]._children.append(unescape(html[at:]))
    return root


def _tree(page: str | Element) -> Element:
    """The parsed tree of a page given as html text or as an already parsed tree."""
    return page if isinstance(page, Element) else parse_html(page)


# ---------------------------------------------------------------------------
# Per-page extractors (pure Python, one page at a time)
# ---------------------------------------------------------------------------

def _cell_text(cell: Element) -> str:
    return cell.text(skip_hidden=True)


def table_rows(table: Element) -> tuple[list[str | None], list[list[str | None]]]:
    """Header texts and body-row cell texts of one table.

    The header is the ``<thead>`` rows, else the leading rows made only of ``<th>``; the last
    header row names the columns. Rows of nested tables are not rows of this table. Spanning
    cells are not repeated, so a row under a ``rowspan`` cell is shorter than the header.
    """
    rows: list[tuple[Element, bool]] = []

    def collect(node: Element, in_head: bool) -> None:
        for child in node.child_elements():
            if child.tag == "tr":
                rows.append((child, in_head))
            elif child.tag in ("thead", "tbody", "tfoot"):
                collect(child, in_head or child.tag == "thead")

    collect(table, False)
    header_rows: list[Element] = []
    body: list[Element] = []
    for tr, in_head in rows:
        cells = [c for c in tr.child_elements() if c.tag in ("td", "th")]
        if not body and (in_head or (cells and all(c.tag == "th" for c in cells))):
            header_rows.append(tr)
        else:
            body.append(tr)
    headers: list[str | None] = []
    if header_rows:
        headers = [_cell_text(c) for c in header_rows[-1].child_elements() if c.tag in ("td", "th")]
    body_cells = [[_cell_text(c) for c in tr.child_elements() if c.tag in ("td", "th")] for tr in body]
    return headers, body_cells


def page_tables(html: str | Element, classes: list[str]) -> Iterator[dict]:
    """One dict per body row of every table having all ``classes``."""
    root = _tree(html)
    wanted = set(classes)
    for table_idx, table in enumerate(root.find_all("table", wanted)):
        headers, body = table_rows(table)
        for row_idx, cells in enumerate(body):
            yield {
                "table_idx": table_idx,
                "row_idx": row_idx,
                "table_style": table.attrs.get("style"),
                "headers": headers,
                "cells": cells,
            }


def page_squad_tables(html: str | Element) -> Iterator[dict]:
    """Player rows of every squad table, with the last h2 and the last h3 text before its table."""
    root = _tree(html)
    last = {"h2": None, "h3": None}
    table_idx = 0
    wanted = {"sortable", "wikitable", "plainrowheaders"}
    for el in root.elements("table", *last):
        if el.tag in last:
            last[el.tag] = el.text()
        elif el.tag == "table" and wanted <= el.classes:
            headers, body = table_rows(el)
            for row_idx, cells in enumerate(body):
                yield {"table_idx": table_idx, "row_idx": row_idx, "heading_h2": last["h2"],
                       "heading_h3": last["h3"], "headers": headers, "cells": cells}
            table_idx += 1


def page_headings(html: str, tags: tuple[str, ...] = ("h2", "h3")) -> Iterator[dict]:
    """Raw text of every heading of the given levels, numbered per level in document order."""
    root = _tree(html)
    counters = dict.fromkeys(tags, 0)
    for el in root.elements(*tags):
        yield {"tag": el.tag, "ordinal": counters[el.tag], "text": el.text()}
        counters[el.tag] += 1


def _first_text(scope: Element, tag: str, classes: set[str], sep: str = "") -> str | None:
    el = scope.find(tag, classes)
    return el.stripped_text(sep) if el is not None else None


def _is_card(el: Element) -> bool:
    return (el.tag == "div" and "footballbox" in el.classes
            and (el.attrs.get("itemtype") or "").endswith("SportsEvent"))


def page_match_cards(html: str | Element) -> Iterator[dict]:
    """One dict of raw field texts per match box, in document order."""
    root = _tree(html)
    cards = [el for el in root.elements("div") if _is_card(el)]
    for card_idx, card in enumerate(cards):
        fleft = card.find("div", {"fleft"})
        fright = card.find("div", {"fright"})
        date_text = _first_text(fleft, "div", {"fdate"}) if fleft is not None else None
        time_text = _first_text(fleft, "div", {"ftime"}) if fleft is not None else None
        attendance = referee = None
        links: list[str] = []
        if fright is not None:
            divs = fright.child_elements("div")
            if len(divs) >= 2:
                attendance = divs[1].stripped_text() or None
            if len(divs) >= 3:
                referee = divs[2].stripped_text() or None
            location = next((d for d in fright.find_all("div") if d.attrs.get("itemprop") == "location"), None)
            if location is not None:
                span = location.find("span")
                if span is not None:
                    links = [a.stripped_text() for a in span.find_all("a")]
        goal_rows = [tr.stripped_text() for tr in card.find_all("tr", {"fgoals"})]
        yield {
            "card_idx": card_idx,
            "date_text": date_text,
            "time_text": time_text,
            "home": _first_text(card, "th", {"fhome"}, " "),
            "score": _first_text(card, "th", {"fscore"}),
            "away": _first_text(card, "th", {"faway"}, " "),
            "goal_rows": goal_rows,
            "location_links": links,
            "attendance_text": attendance,
            "referee_text": referee,
        }


# Where a match row of a layout table holds each text: the cell, by alignment or by place, and the
# element inside it.
LAYOUT_TEXTS = {"home": ("right", "a"), "score": ("center", "b"), "away": (2, "a")}


def _layout_text(cells: list[Element], spot: str | int, tag: str) -> str | None:
    """Trimmed text of the first ``tag`` in the cell at ``spot``: the first so aligned, or the one in that place."""
    if isinstance(spot, int):
        cell = cells[spot]
    else:
        cell = next((c for c in cells if c.attrs.get("align", "").strip().lower() == spot), None)
    node = cell and cell.find(tag)
    return node.text().strip() if node else None


def _css(element: Element) -> str:
    return "".join(element.attrs.get("style", "").lower().split()).rstrip(";")


def _layout_row(row: Element) -> dict | None:
    """The fields of a date row or match row; null for any other row."""
    cells, style = row.child_elements("td"), _css(row)
    fields = {"kind": "date", "date_text": None, "home": None, "score": None, "away": None, "venue_links": []}
    if cells and not style:
        return fields | {"date_text": cells[0].text().strip()}
    if len(cells) < 4 or style != "font-size:90%":
        return None
    texts = {name: _layout_text(cells, *spot) for name, spot in LAYOUT_TEXTS.items()}
    return fields | texts | {"kind": "match", "venue_links": [link.text().strip() for link in cells[3].find_all("a")]}


def page_layout_rows(html: str | Element) -> Iterator[dict]:
    """Date and match rows of the page's full-width layout tables, numbered in document order."""
    tables = (t for t in _tree(html).find_all("table") if _css(t) == "width:100%" and t.attrs.get("cellspacing") == "1")
    kept = filter(None, (_layout_row(row) for table in tables for row in table.find_all("tr")))
    for number, fields in enumerate(kept):
        yield {"row_idx": number, **fields}


def page_wikitable_rows(html: str | Element) -> Iterator[dict]:
    """Cell texts of every row with a ``td`` in a ``wikitable``, numbered over the page, white space collapsed."""
    number, stack = 0, [(_tree(html), False)]
    while stack:
        node, wanted = stack.pop()
        if node.tag == "table":
            wanted = "wikitable" in node.classes
        elif node.tag == "tr" and wanted and node.child_elements("td"):
            cells = [c for c in node.child_elements() if c.tag in ("td", "th")]
            yield {"row": number, "cells": [" ".join(c.text().split()) for c in cells]}
            number += 1
        stack.extend((c, wanted) for c in reversed(node._children) if isinstance(c, Element))


def page_profile(html: str) -> dict:
    root = _tree(html)
    counts = {"n_squad_tables": 0, "n_wikitables": 0, "n_cards": 0, "n_layout_tables": 0}
    squad = {"sortable", "wikitable", "plainrowheaders"}
    for el in root.elements("table", "div"):
        if el.tag == "table":
            cls = el.classes
            if squad <= cls:
                counts["n_squad_tables"] += 1
            if "wikitable" in cls:
                counts["n_wikitables"] += 1
            if el.attrs.get("cellspacing") == "1":
                counts["n_layout_tables"] += 1
        elif _is_card(el):
            counts["n_cards"] += 1
    return counts


# ---------------------------------------------------------------------------
# Spark wrappers
# ---------------------------------------------------------------------------

STRINGS = T.ArrayType(T.StringType())

TABLE_ROWS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("table_idx", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("table_style", T.StringType()),
    T.StructField("headers", STRINGS),
    T.StructField("cells", STRINGS),
])

SQUAD_ROWS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("table_idx", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("heading_h2", T.StringType()),
    T.StructField("heading_h3", T.StringType()),
    T.StructField("headers", STRINGS),
    T.StructField("cells", STRINGS),
])

HEADINGS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

CARDS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("card_idx", T.IntegerType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("home", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("away", T.StringType()),
    T.StructField("goal_rows", STRINGS),
    T.StructField("location_links", STRINGS),
    T.StructField("attendance_text", T.StringType()),
    T.StructField("referee_text", T.StringType()),
])

LAYOUT_ROWS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("home", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("away", T.StringType()),
    T.StructField("venue_links", STRINGS),
])

WIKITABLE_ROWS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("cells", STRINGS),
])

PROFILE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("n_squad_tables", T.IntegerType()),
    T.StructField("n_wikitables", T.IntegerType()),
    T.StructField("n_cards", T.IntegerType()),
    T.StructField("n_layout_tables", T.IntegerType()),
])


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    def conv(dt):
        if isinstance(dt, T.LongType):
            return pa.int64()
        if isinstance(dt, T.IntegerType):
            return pa.int32()
        if isinstance(dt, T.StringType):
            return pa.string()
        if isinstance(dt, T.ArrayType):
            return pa.list_(conv(dt.elementType))
        raise TypeError(dt)
    return pa.schema([pa.field(f.name, conv(f.dataType)) for f in schema.fields])


def _flat_mapper(schema: T.StructType, per_page, extra_col: str | None = None, flush_rows: int = 2000):
    """Build a mapInArrow function applying ``per_page(html[, extra]) -> iterable of dicts``."""
    arrow_schema = _arrow_schema(schema)
    names = schema.fieldNames()

    def run(batches):
        out = {n: [] for n in names}
        count = 0
        for batch in batches:
            # Pages take several times as much as Python strings: make them one by one.
            columns = [batch.column(name) for name in ("page_id", "html", *([extra_col] if extra_col else []))]
            for page_id, html, *extra in ([value.as_py() for value in row] for row in zip(*columns)):
                if html is None:
                    continue
                rows = per_page(html, *extra)
                for row in rows:
                    out["page_id"].append(page_id)
                    for n in names[1:]:
                        out[n].append(row.get(n))
                    count += 1
                if count >= flush_rows:
                    yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)
                    out = {n: [] for n in names}
                    count = 0
        if count:
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return run


def _pages(pages: DataFrame, *extra: str) -> DataFrame:
    """Keep only the columns the extractor needs (``html`` is by far the widest)."""
    return pages.select("page_id", "html", *extra).where("html IS NOT NULL")


def extract_tables(pages: DataFrame, classes: list[str]) -> DataFrame:
    """Body rows of every ``<table>`` having all ``classes``: style, header texts and cell texts.

    ``table_idx`` numbers the matching tables of a page and ``row_idx`` the body rows of a table,
    both zero-based in document order. Hidden (``display:none``) elements are dropped and text nodes
    join with no separator; an empty cell is an empty string.
    """
    cls = list(classes)
    return _pages(pages).mapInArrow(_flat_mapper(TABLE_ROWS, lambda h: page_tables(h, cls)), TABLE_ROWS)


def extract_squad_tables(pages: DataFrame) -> DataFrame:
    """Rows of squad tables (``sortable wikitable plainrowheaders``) with the headings before each.

    Both the last h2 and the last h3 text before a table are kept, so the caller can pick the
    level its edition uses after joining page context, without moving any html.
    """
    return _pages(pages).mapInArrow(_flat_mapper(SQUAD_ROWS, page_squad_tables), SQUAD_ROWS)


def extract_headings(pages: DataFrame, tags: tuple[str, ...] = ("h2", "h3")) -> DataFrame:
    """Raw text of every heading of the given levels, with its per-level document-order ordinal."""
    levels = tuple(tags)
    return _pages(pages).mapInArrow(_flat_mapper(HEADINGS, lambda h: page_headings(h, levels)), HEADINGS)


def extract_match_cards(pages: DataFrame) -> DataFrame:
    """One row of raw field texts per ``div.footballbox`` SportsEvent card, in document order.

    Field texts trim each text node and join them with no separator (team names with a space);
    hidden text is kept. A missing optional field is null and missing lists are empty.
    """
    return _pages(pages).mapInArrow(_flat_mapper(CARDS, page_match_cards), CARDS)


def extract_layout_rows(pages: DataFrame) -> DataFrame:
    """Date rows and match rows of the header-less layout tables used by some results pages."""
    return _pages(pages).mapInArrow(_flat_mapper(LAYOUT_ROWS, page_layout_rows), LAYOUT_ROWS)


# Every row kind the page jobs read, in one schema: ``part`` says which fields are filled.
PAGE_PARTS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("part", T.StringType()),
    T.StructField("table_idx", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("table_style", T.StringType()),
    T.StructField("heading_h2", T.StringType()),
    T.StructField("heading_h3", T.StringType()),
    T.StructField("headers", STRINGS),
    T.StructField("cells", STRINGS),
    T.StructField("card_idx", T.IntegerType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("home", T.StringType()),
    T.StructField("score", T.StringType()),
    T.StructField("away", T.StringType()),
    T.StructField("goal_rows", STRINGS),
    T.StructField("location_links", STRINGS),
    T.StructField("attendance_text", T.StringType()),
    T.StructField("referee_text", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("venue_links", STRINGS),
    T.StructField("tag", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("text", T.StringType()),
])


# The kinds the whole pipeline from pages reads, and the page of an edition that each is found on.
ALL_PARTS = ("squad", "table", "card", "layout")
PART_PAGES = {"squad": "squads", "heading": "squads", "table": "results", "card": "results", "layout": "results"}


def page_parts(html: str, parts: tuple[str, ...] = ALL_PARTS) -> Iterator[dict]:
    """The requested row kinds of one page, parsed once: squad-table rows (``squad``), ``wikitable``
    rows (``table``), match cards (``card``), layout rows (``layout``) and h2/h3 headings
    (``heading``).

    Each row carries ``part`` and the fields of the matching single-purpose extractor; the ordinals
    are the same as theirs. A first row with part ``page`` and no fields records that the page was
    read.
    """
    yield {"part": "page"}
    root = parse_html(html)
    if "squad" in parts:
        for row in page_squad_tables(root):
            yield {"part": "squad", **row}
    if "table" in parts:
        for row in page_tables(root, ["wikitable"]):
            yield {"part": "table", **row}
    if "card" in parts:
        for row in page_match_cards(root):
            yield {"part": "card", **row}
    if "layout" in parts:
        for row in page_layout_rows(root):
            yield {"part": "layout", **row}
    if "heading" in parts:
        for row in page_headings(root):
            yield {"part": "heading", **row}


def extract_page_parts(pages: DataFrame, parts: tuple[str, ...] = ALL_PARTS) -> DataFrame:
    """The requested row kinds of every page in one pass: each page is scanned and parsed once.

    Every page gets a ``page`` row, so the result also tells which pages were read; jobs use that to
    choose pages from fetch metadata without reading the html again. The result is far smaller than
    the html, so callers write it once and read each kind back by ``part``. If ``pages`` has a column
    ``kinds`` (as in ``PART_PAGES``; null: all), a page gives only the row kinds found on such pages.
    """
    wanted = tuple(parts)
    if "kinds" not in pages.columns:
        return _pages(pages).mapInArrow(_flat_mapper(PAGE_PARTS, lambda h: page_parts(h, wanted)), PAGE_PARTS)

    def of_kinds(html: str, kinds: list[str] | None) -> Iterator[dict]:
        return page_parts(html, tuple(p for p in wanted if kinds is None or PART_PAGES[p] in kinds))

    return _pages(pages, "kinds").mapInArrow(_flat_mapper(PAGE_PARTS, of_kinds, "kinds"), PAGE_PARTS)


def part_rows(parts: DataFrame, part: str, schema: T.StructType) -> DataFrame:
    """The rows of one kind from :func:`extract_page_parts`, in the schema of its own extractor."""
    return parts.where(parts["part"] == part).select(*schema.fieldNames())


def extract_wikitable_rows(pages: DataFrame) -> DataFrame:
    """Cell texts of every body row of a page's ``wikitable`` tables, numbered over the whole page."""
    return _pages(pages).mapInArrow(_flat_mapper(WIKITABLE_ROWS, page_wikitable_rows), WIKITABLE_ROWS)


def profile_pages(pages: DataFrame) -> DataFrame:
    """Count per page the squad tables, wikitables, match cards and layout tables."""
    return _pages(pages).mapInArrow(_flat_mapper(PROFILE, lambda h: [page_profile(h)]), PROFILE)
