"""Render the visible text of web pages the way a browser would lay it out in plain text.

The page is read tag by tag into a stack of open elements, with the end tags that HTML lets
authors leave out.  Inline elements run on, blocks start a new line, paragraphs and headings
stand apart, list items get their mark and indent, and the cells of a table line up.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomreel.llm.text import text_slices

# Elements that never show text, and those that stand in a page's head.
HIDDEN = {"script", "style", "template", "noscript", "head", "title", "object", "iframe", "datalist", "svg"}
IN_HEAD = {"title", "meta", "link", "base", "script", "style", "noscript", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

# Line breaks around a block: 1 starts a new line, 2 leaves an empty line.
BLOCKS = dict.fromkeys(["address", "article", "aside", "body", "caption", "center", "dd", "details", "div",
                        "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "header", "html",
                        "legend", "li", "main", "nav", "option", "section", "summary", "tr"], 1)
BLOCKS |= dict.fromkeys(["blockquote", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "ol", "p", "pre", "table", "ul"], 2)

# A start tag ends these open elements, looking no further out than the given ones.
_CELL, _ROW = {"td", "th"}, {"tr"}
ENDS = {"li": ({"li"}, {"ul", "ol"}), "option": ({"option"}, {"select"}),
        "td": (_CELL, {"tr", "table"}), "th": (_CELL, {"tr", "table"}),
        "tr": (_ROW | {"caption"}, {"table"})}
ENDS |= dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"}))
ENDS |= dict.fromkeys(["tbody", "thead", "tfoot"], (_ROW | {"tbody", "thead", "tfoot", "caption"}, {"table"}))
_ENDS_PARAGRAPH = set(BLOCKS) - {"tr", "caption", "option", "legend", "summary", "html", "body"}
_PARAGRAPH_SCOPE = {"table", "td", "th", "caption", "li", "button", "object"}

_SPACE = re.compile(r"[ \t\n\r\f]+")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.I)
_MOST_COLUMNS, _MOST_ROWS = 1000, 65534  # that one cell may span


Cell = tuple[int, int, str]  # first column, number of columns, text


class _Flow:
    """Text under way: pieces, and the line breaks owed before the next one."""

    def __init__(self):
        self.pieces: list[str] = []
        self.breaks, self.space = 0, False

    def add(self, text: str, exact: bool = False) -> None:
        if not exact:
            lead, trail = text[:1] in " \t\n\r\f", text[-1:] in " \t\n\r\f"
            text = _SPACE.sub(" ", text).strip(" ")
            self.space |= lead
            if not text:
                return
        if self.breaks and self.pieces:
            self.pieces.append("\n" * self.breaks)
        elif not exact and self.space and self.pieces:
            self.pieces.append(" ")
        self.pieces.append(text)
        self.breaks, self.space = 0, not exact and trail

    def part(self, breaks: int) -> None:
        if breaks:
            self.breaks, self.space = max(self.breaks, breaks), False

    def text(self) -> str:
        return "".join(self.pieces)


class _Element:
    __slots__ = ("tag", "hidden", "unseen", "exact", "flow", "count", "rows", "spans", "taken")

    def __init__(self, tag: str, parent: _Element | None, hidden: bool, unseen: bool | None = None):
        self.tag = tag
        self.hidden = hidden or (parent is not None and parent.hidden)
        # Unlike hidden ones, elements inside an unseen one may be visible again.
        self.unseen = (parent is not None and parent.unseen) if unseen is None else unseen
        self.exact = tag in ("pre", "textarea") or (parent is not None and parent.exact)
        # List items, cells and quotes are laid out on their own, then placed as a whole.
        own = parent is None or tag in ("li", "td", "th", "blockquote", "table")
        self.flow = _Flow() if own else parent.flow
        self.count = 0
        self.rows: list[list[Cell]] = []  # of a table
        self.spans = (1, 1)  # columns and rows of a cell
        self.taken: dict[int, int] = {}  # the last row that cells from above fill, by column


def _indent(text: str, mark: str) -> str:
    return mark + re.sub(r"\n(?=[^\n])", "\n" + " " * len(mark), text)


def _table(rows: list[list[Cell]]) -> str:
    """Rows of cells in aligned columns; a cell may hold several lines and span columns."""
    cells = [(at, span, text.split("\n")) for row in rows for at, span, text in row]
    widths = [0] * max((at + span for at, span, _ in cells), default=0)
    for at, span, lines in sorted(cells, key=lambda cell: cell[1]):
        wide = max(map(len, lines)) - 2 * (span - 1) - sum(widths[at:at + span])
        widths[at + span - 1] += max(0, wide)
    begins = [0, *accumulate(w + 2 for w in widths)]
    out = []
    for row in rows:
        lines = [(begins[at], text.split("\n")) for at, _, text in row]
        for k in range(max((len(text) for _, text in lines), default=0)):
            line = ""
            for begin, text in lines:
                line = line.ljust(begin) + (text[k] if k < len(text) else "")
            out.append(line.rstrip())
    return "\n".join(out)


def _number(value: str | None, most: int, otherwise: int) -> int:
    found = re.match(r"\s*\+?([0-9]{1,9})", value or "")
    return min(int(found[1]), most) if found else otherwise


class PageText(HTMLParser):
    """Feed a page, then read ``text()``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", None, False)]
        self.tags: Counter[str] = Counter()  # of open elements

    def _close_to(self, tags: set[str], scope: set[str]) -> None:
        if not any(self.tags[tag] for tag in tags):
            return  # nothing to look for, however deep the page is
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                while len(self.open) > i:
                    self._pop()
                return
            if self.open[i].tag in scope:
                return

    def _breaks(self, tag: str) -> int:
        """Line breaks around a block; a list inside a list keeps close to its item."""
        if tag in ("ul", "ol") and self.tags["li"]:
            return 1
        return BLOCKS.get(tag, 0)

    def _pop(self) -> None:
        e = self.open.pop()
        self.tags[e.tag] -= 1
        parent = self.open[-1]
        if e.hidden:
            return
        if e.flow is parent.flow:
            e.flow.part(self._breaks(e.tag))
            return
        text = e.flow.text()
        if e.tag in ("td", "th"):
            table = next((x for x in reversed(self.open) if x.tag == "table"), None)
            if table is not None:
                if not table.rows or (parent.tag == "tr" and parent.count == 0):
                    table.rows.append([])
                parent.count += 1
                row, number, (columns, down) = table.rows[-1], len(table.rows), e.spans
                at = row[-1][0] + row[-1][1] if row else 0
                while table.taken.get(at, 0) >= number:
                    at += 1
                row.append((at, columns, text))
                if down > 1:
                    table.taken.update(dict.fromkeys(range(at, at + columns), number + down - 1))
                return
        if e.tag == "table":
            text = "\n".join(filter(None, [text, _table(e.rows)]))
        elif e.tag == "li":
            holder = next((x for x in reversed(self.open) if x.tag in ("ol", "ul")), parent)
            holder.count += 1
            text = text and _indent(text, f"{holder.count}. " if holder.tag == "ol" else "- ")
        elif e.tag == "blockquote":
            text = text and _indent(text, "  ")
        around = BLOCKS.get(e.tag, 1)
        parent.flow.part(around)
        if text:
            parent.flow.add(text, exact=True)
        parent.flow.part(around)

    def handle_starttag(self, tag: str, attrs) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._pop()
        if tag in ENDS:
            self._close_to(*ENDS[tag])
        if tag in _ENDS_PARAGRAPH:
            self._close_to({"p"}, _PARAGRAPH_SCOPE)
        top = self.open[-1]
        if tag in VOID:
            if tag == "br" and not (top.hidden or top.unseen):
                top.flow.add("", exact=True)
                top.flow.breaks = 1
            elif tag == "hr" and not (top.hidden or top.unseen):
                top.flow.part(2)
            return
        given = dict(reversed(attrs))  # the first of repeated attributes counts
        style = given.get("style") or ""
        seen = _VISIBILITY.findall(style)
        element = _Element(tag, top, tag in HIDDEN or "hidden" in given or bool(_NOT_SHOWN.search(style)),
                           seen[-1].lower() != "visible" if seen else None)
        if tag in _CELL:
            element.spans = (max(1, _number(given.get("colspan"), _MOST_COLUMNS, 1)),
                             max(1, _number(given.get("rowspan"), _MOST_ROWS, 1)))
        elif tag == "ol":
            element.count = _number(given.get("start"), 10**9, 1) - 1
        if element.flow is top.flow and not element.hidden:
            top.flow.part(self._breaks(tag))
        self.open.append(element)
        self.tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)  # HTML reads <div/> as <div>

    def handle_endtag(self, tag: str) -> None:
        scope = {"table"} if tag not in ("table", "body", "html") else set()
        self._close_to({tag}, scope)

    def handle_data(self, data: str) -> None:
        top = self.open[-1]
        if not (top.hidden or top.unseen):
            top.flow.add(data, exact=top.exact)

    def _rest_if_open(self, end: int) -> int:
        """As in browsers, a tag or comment that is never closed takes in the rest of the page."""
        return len(self.rawdata) if end < 0 else end

    def parse_starttag(self, i: int) -> int:
        return self._rest_if_open(super().parse_starttag(i))

    def parse_endtag(self, i: int) -> int:
        return self._rest_if_open(super().parse_endtag(i))

    def parse_comment(self, i: int, report: int = 1) -> int:
        return self._rest_if_open(super().parse_comment(i, report))

    def parse_pi(self, i: int) -> int:
        return self._rest_if_open(super().parse_pi(i))

    def parse_html_declaration(self, i: int) -> int:
        return self._rest_if_open(super().parse_html_declaration(i))

    def text(self) -> str:
        self.close()
        while len(self.open) > 1:
            self._pop()
        return self.open[0].flow.text()


def page_text(html: str | None) -> str | None:
    """The visible text of one page; null for null."""
    if html is None:
        return None
    page = PageText()
    page.feed(html)
    return page.text()


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "html"):
            texts = pa.array(map(page_text, part.column("html").to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), texts],
                                             ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``: all visible text of its ``html``.

    A null page stays null, a page without visible text becomes empty; broken markup is read
    as browsers do, by closing what is open; repeated rows stay.
    """
    return (pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html")
            .mapInArrow(_render, "page_id bigint, url string, text string"))
