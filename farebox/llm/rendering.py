"""Render HTML pages to the text a reader would see, with its layout.

A parser's events drive a stack of open elements. An element that HTML lets
authors leave open is closed when its successor begins, and one that is hidden
takes its whole content with it. When an element closes, its content is laid
out and handed to its parent: blocks stand on lines of their own, list items get
a dash or their number, and table cells are padded into columns.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from farebox.llm.words import text_column

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head script style template noscript title iframe object svg datalist audio video canvas "
             "annotation annotation-xml mjx-assistive-mml".split())
# All that can stand in a head; anything else ends it.
IN_HEAD = set("base basefont bgsound link meta title style script noscript noframes template".split())
# Here "/>" closes an element, as it does not in HTML, which begins again inside the second set.
FOREIGN, HTML_AGAIN = {"svg", "math"}, {"mi", "mo", "mn", "ms", "mtext", "annotation-xml", "foreignobject", "desc", "title"}
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre section "
             "summary table tbody tfoot thead tr ul".split())
SPACED = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
# An opening tag closes these elements if one is open inside the nearest of the scope elements.
_CLOSES_P = BLOCKS - set("body caption dd dt html legend li optgroup option summary tbody tfoot thead tr".split())
IMPLIED = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
           "th": ({"td", "th"}, {"tr", "table"}), "tbody": ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}),
           "tfoot": ({"thead", "tbody", "tr", "caption"}, {"table"}), "thead": ({"caption"}, {"table"}),
           "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
           "body": ({"head"}, {"html"})}
IMPLIED |= {tag: ({"p"}, {"td", "th", "table", "button", "object"}) for tag in _CLOSES_P}
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SPACES = re.compile(r"[ \t\r\n\f]+")
# Marks in the flow of pieces: a line end, a block's edge, and a block's edge with an empty line.
LINE, EDGE, GAP = object(), object(), object()


MOST_COLUMNS = 1000  # that a cell can span in HTML


class AsWritten(str):
    """Text whose white space is kept, as in program code."""


class Element:
    __slots__ = ("tag", "hidden", "as_written", "parts", "items", "rows", "cells", "start", "columns")

    def __init__(self, tag: str, hidden: bool, as_written: bool = False, start: int = 1, columns: int = 1):
        self.tag, self.hidden, self.as_written, self.start, self.columns = tag, hidden, as_written, start, columns
        self.parts: deque = deque()
        self.items = 0
        self.rows: list[list[str]] = []
        self.cells: list[str] = []

    def take(self, parts: deque):
        """Add a child's parts; the shorter of both is moved, so deep nesting stays cheap."""
        if len(self.parts) < len(parts):
            parts.extendleft(reversed(self.parts))
            self.parts = parts
        else:
            self.parts.extend(parts)


def lay_out(parts: deque) -> str:
    """Join text and marks: white space collapses, edges and gaps become line ends."""
    out: list[str] = []
    breaks, space, begun = 0, False, False
    for part in parts:
        if part is LINE:
            breaks, space = breaks + 1, False
        elif part is EDGE or part is GAP:
            breaks, space = max(breaks, 1 if part is EDGE else 2), False
        elif isinstance(part, tuple):  # laid out already
            if part[0]:
                out.append("\n" * min(breaks, 2) if begun else "")
                out.append(part[0])
                breaks, space, begun = 0, False, True
        elif isinstance(part, AsWritten):
            out.append("\n" * min(breaks, 2) if breaks and begun else " " * (space and begun))
            out.append(part)
            breaks, space, begun = 0, False, True
        else:
            text = _SPACES.sub(" ", part)
            body = text.strip(" ")
            if not body:
                space = space or bool(text)
                continue
            if breaks and begun:
                out.append("\n" * min(breaks, 2))
            elif begun and (space or text[0] == " "):
                out.append(" ")
            out.append(body)
            breaks, space, begun = 0, text[-1] == " ", True
    return "".join(out)


def align_table(rows: list[list[str]]) -> str:
    """Rows as lines, cells padded to their column's width, two spaces apart."""
    rows = [[" ".join(cell.split()) for cell in row] for row in rows if any(row)]
    widths = [max(len(row[c]) for row in rows if c < len(row)) for c in range(max(map(len, rows), default=0))]
    return "\n".join("  ".join(c.ljust(w) for c, w in zip(row, widths, strict=False)).rstrip() for row in rows)


class Renderer(HTMLParser):
    """Builds the open part of the tree; ``text()`` closes it and returns the page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False)]
        self.n_open: Counter = Counter()  # by tag

    def handle_starttag(self, tag, attrs):
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close_to(len(self.open) - 1)
        closes, scope = IMPLIED.get(tag, (None, None))
        if closes and any(self.n_open[t] for t in closes):
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in scope:
                    break
                if self.open[depth].tag in closes:
                    self.close_to(depth)
                    if not any(self.n_open[t] for t in closes):
                        break
        top = self.open[-1]
        if tag == "br" or tag == "hr":
            top.parts.append(LINE if tag == "br" else EDGE)
        if tag in VOID:
            return
        known = dict(attrs)
        # KaTeX writes a formula twice; its style sheet hides the first one.
        hidden = (top.hidden or tag in HIDDEN or "hidden" in known or known.get("class") == "katex-mathml"
                  or bool(_UNSEEN.search(known.get("style") or "")))
        start, columns = (known.get(name) or "1" for name in ("start", "colspan"))
        self.open.append(Element(tag, hidden, top.as_written or tag == "pre",
                                 int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1,
                                 min(int(columns), MOST_COLUMNS) if re.fullmatch(r"[0-9]{1,9}", columns) else 1))
        self.n_open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            around = next((e.tag for e in reversed(self.open[:-1]) if e.tag in FOREIGN or e.tag in HTML_AGAIN), None)
            if tag in FOREIGN or around in FOREIGN:
                self.close_to(len(self.open) - 1)

    def handle_endtag(self, tag):
        if not self.n_open[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.close_to(depth)
                return
            if self.open[depth].tag in ("td", "th", "table") and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                return  # a stray end tag doesn't reach out of its cell

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip():
            self.close_to(len(self.open) - 1)
        top = self.open[-1]
        if not top.hidden:
            if top.tag == "pre" and not top.parts:
                data = data.removeprefix("\r").removeprefix("\n")  # a line end right after the tag does not count
            top.parts.append(AsWritten(data) if top.as_written else data)

    def close_to(self, depth: int):
        while len(self.open) > depth:
            child = self.open.pop()
            self.n_open[child.tag] -= 1
            if not child.hidden:
                self.place(child, self.open[-1])

    def place(self, child: Element, parent: Element):
        tag = child.tag
        if tag in ("td", "th"):
            parent.cells += [lay_out(child.parts), *[""] * (child.columns - 1)]
        elif tag == "tr":
            parent.rows.append(child.cells or [lay_out(child.parts)])
        elif tag in ("thead", "tbody", "tfoot"):
            parent.rows += child.rows
            parent.take(child.parts)
        elif tag == "pre":
            parent.parts += [GAP, (lay_out(child.parts).rstrip(),), GAP]
        elif tag == "table":
            stray = [child.cells] if child.cells else []
            parent.parts += [GAP, *child.parts, EDGE, (align_table(child.rows + stray),), GAP]
        elif tag == "li":
            mark = f"{parent.start + parent.items}. " if parent.tag == "ol" else "- "
            parent.items += 1
            body = lay_out(child.parts).replace("\n\n", "\n").replace("\n", "\n" + " " * len(mark))
            parent.parts += [EDGE, (mark + body if body else "",), EDGE]
        elif tag in BLOCKS:
            edge = GAP if tag in SPACED else EDGE
            child.parts.appendleft(edge)
            child.parts.append(edge)
            parent.take(child.parts)
        else:
            parent.take(child.parts)
        if tag not in ("table", "thead", "tbody", "tfoot", "tr", "td", "th"):
            parent.rows += child.rows  # rows and cells without a table around them
            parent.cells += child.cells

    def text(self) -> str:
        self.close()
        self.close_to(1)
        root = self.open[0]
        loose = root.rows + ([root.cells] if root.cells else [])
        return lay_out([*root.parts, EDGE, (align_table(loose),)] if loose else root.parts)


def render(html: str | None) -> str:
    """Visible text of one page; nothing for null and empty pages."""
    if not html:
        return ""
    renderer = Renderer()
    renderer.feed(html)
    return renderer.text()


def render_pages(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace ``html_col`` by ``text_col`` with the visible text of every page.

    Null and empty pages give an empty text, plain text gives itself with white
    space collapsed, and broken markup is read as browsers do where tags are left
    open. Code in ``pre`` keeps its white space. Very long pages are rendered whole. Repeated rows and other columns stay as they are; an existing column
    named ``text_col`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    schema = pages.select(*kept).schema.add(text_col, StringType())

    def run(batches):
        for batch in batches:
            html = text_column(batch.column(len(kept)))
            for at in range(0, len(html), 256):
                part = html.slice(at, 256)
                texts = pa.array([render(h) for h in part.to_pylist()], pa.string())
                yield pa.record_batch([batch.column(k).slice(at, len(part)) for k in range(len(kept))] + [texts],
                                      [*kept, text_col])
    return pages.select(*kept, html_col).mapInArrow(run, schema)
