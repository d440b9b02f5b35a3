"""Visible text of web pages, laid out as a browser would.

A page is parsed into a tree: missing end tags are implied as in HTML (a new paragraph,
list item or table cell closes the last one), stray end tags are ignored. The tree is then
rendered. Hidden elements give nothing; blocks stand on lines of their own, paragraphs and
headings with an empty line around them; list items are marked; the cells of a table are
padded so that its columns line up.
"""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table
from kestrel.workers import ship_package

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())  # no tags inside
HIDDEN = frozenset(
    "head title script style template noscript iframe noembed noframes object audio video canvas svg datalist".split()
)
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure fieldset hr".split())
BLOCKS = SPACED | frozenset(
    "address article aside body center dd details dialog div dt figcaption footer form header html legend li main nav "
    "section summary optgroup option caption tr td th".split()
)
CLOSES_PARAGRAPH = BLOCKS - {"option", "optgroup", "caption", "body", "html", "legend", "summary"}
# A start tag ends open elements of these kinds, unless one of the barriers lies between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"td", "th", "tr"}, {"table"}),
    "tbody": ({"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}, {"table"}),
    "thead": ({"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}, {"table"}),
    "body": ({"head"}, set()),
}
MAX_TABLES = 50  # tables nested deeper are laid out like other blocks
SCOPES = frozenset({"table", "td", "th", "caption", "html"})  # an end tag inside can't close what is outside

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|[^<]+|<", re.S
)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_OPEN_COMMENT = re.compile(r"<[!?]")
_SPACES = re.compile(r"[ \t\n\r\f]+")


class Node:
    """An element: its tag, attributes, and children (elements and strings)."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str]):
        self.tag, self.attributes, self.children = tag, attributes, []

    @property
    def hidden(self) -> bool:
        a = self.attributes
        return self.tag in HIDDEN or self.tag == "dialog" and "open" not in a or bool(a) and (
            "hidden" in a
            or self.tag == "input" and a.get("type", "").lower() == "hidden"
            or _HIDING_STYLE.search(a.get("style", "")) is not None
        )


class _OpenElements:
    """The elements that are open, outermost first, and where those of each tag stand.

    Looking an element up takes no walk over the open ones, so pages take linear time
    however deep they nest.
    """

    def __init__(self, root: Node):
        self.stack = [root]
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    def add(self, node: Node) -> None:
        self.places[node.tag].append(len(self.stack))
        self.stack.append(node)

    def end_from(self, place: int) -> None:
        for node in reversed(self.stack[place:]):
            self.places[node.tag].pop()
        del self.stack[place:]

    def last(self, tags: Iterable[str]) -> int:
        """Place of the innermost element of these tags; 0, the root's, if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=0)

    def imply(self, closed: set[str], barriers: set[str] | frozenset[str]) -> None:
        """End the outermost element of a tag in ``closed`` that no barrier shields."""
        barrier, found = self.last(barriers - closed), []
        for tag in closed:
            places = self.places[tag]
            found += places[bisect_right(places, barrier) :][:1]
        if found:
            self.end_from(min(found))

    def close(self, tag: str) -> None:
        """End the innermost element of this tag, unless it lies outside the current cell or table."""
        place = self.last([tag])
        if place and (tag in ("table", "tr", "tbody", "thead", "tfoot", "body") or self.last(SCOPES) <= place):
            self.end_from(place)


def parse(page: str) -> Node:
    """The tree of a page; never fails, whatever the markup."""
    root = Node("html", {})
    elements = _OpenElements(root)
    stack = elements.stack
    at, last_tag = 0, page.rfind(">")
    while at < len(page):
        if at > last_tag:  # only text can follow, up to an open comment
            stack[-1].children.append(html.unescape(_OPEN_COMMENT.split(page[at:], maxsplit=1)[0]))
            break
        token = _TOKEN.match(page, at)
        at = token.end()
        name = token[2]
        if name is None:
            if not token[0].startswith(("<!", "<?")):
                stack[-1].children.append(html.unescape(token[0]))
            continue
        tag = name.lower()
        if token[1]:
            elements.close(tag)
            continue
        if tag == "html":
            continue
        if tag in CLOSES_PARAGRAPH:
            elements.imply({"p"}, SCOPES)
        if tag in IMPLIED_ENDS:
            elements.imply(*IMPLIED_ENDS[tag])
        attributes = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(token[3])} if token[3] else {}
        node = Node(tag, attributes)
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            text = page[at : end.start() if end else len(page)]
            node.children.append(html.unescape(text) if tag in ("textarea", "title") else text)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            elements.add(node)
    return root


class _Lines:
    """Text laid out so far. Runs of white space are one space; blocks begin new lines."""

    def __init__(self):
        self.lines: list[str] = []
        self.current: list[str] = []
        self.blank = False  # an empty line is due before the next text
        self.mark = ""  # of the list item that begins

    def write(self, text: str) -> None:
        self.current.append(text)

    def end_line(self, forced: bool = False) -> None:
        line = _SPACES.sub(" ", "".join(self.current)).strip(" ")
        self.current = []
        if line or forced:
            self.put(line)

    def put(self, line: str) -> None:
        if self.blank and self.lines:
            self.lines.append("")
        self.blank = False
        self.lines.append((self.mark + line).rstrip(" ") if self.mark else line)
        self.mark = " " * len(self.mark) if not self.mark.isspace() else self.mark

    def gap(self) -> None:
        self.end_line()
        self.blank = True


def _render(root: Node, tables: int = 0) -> list[str]:
    out = _Lines()
    # Elements wait on a list of their own, so deep nesting cannot exhaust Python's stack.
    todo: list = [root]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            out.write(item)
        elif callable(item):
            item()
        elif item.hidden:
            continue
        elif item.tag == "br":
            out.end_line(forced=True)
        elif item.tag == "img":
            out.write(item.attributes.get("alt", ""))
        elif item.tag == "table" and tables < MAX_TABLES:
            out.gap()
            for line in _table(item, tables + 1):
                out.put(line)
            out.gap()
        elif item.tag in ("pre", "textarea"):
            out.gap()
            for line in _plain(item).expandtabs(8).strip("\n").split("\n"):
                out.put(line.rstrip())
            out.gap()
        elif item.tag in ("ul", "ol"):
            _list(item, out, todo)
        elif item.tag in BLOCKS:
            after = out.gap if item.tag in SPACED else out.end_line
            after()
            todo.append(after)
            todo += reversed(item.children)
        else:
            todo += reversed(item.children)
    out.end_line()
    return out.lines


def _plain(node: Node) -> str:
    parts, todo = [], [node]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            parts.append(item)
        elif item.tag == "br":
            parts.append("\n")
        elif item is node or not item.hidden:
            todo += reversed(item.children)
    return "".join(parts)


def _list(node: Node, out: _Lines, todo: list) -> None:
    """Queue a list's items, each with a dash or number; inner lists are indented."""
    outer = out.mark
    nested = bool(outer)
    (out.end_line if nested else out.gap)()
    indent = " " * len(outer)
    start = node.attributes.get("start", "1")
    number = int(start) if re.fullmatch(r"-?\d{1,9}", start) else 1
    steps: list = []
    for child in node.children:
        if isinstance(child, Node) and child.tag == "li" and not child.hidden:
            mark = f"{number}. " if node.tag == "ol" else "- "
            number += 1

            def begin(mark=mark):
                out.end_line()
                out.mark = indent + mark

            steps += [begin, *child.children, out.end_line]
        else:
            steps.append(child)

    def finish():
        out.end_line()
        out.mark = indent
        if not nested:
            out.blank = True

    steps.append(finish)
    todo += reversed(steps)


def _width(text: str) -> int:
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in text)


def _span(cell: Node, attribute: str, most: int) -> int:
    """Number of columns or rows of a cell."""
    value = cell.attributes.get(attribute, "1")
    return max(1, min(int(value), most)) if re.fullmatch(r"\d{1,5}", value) else 1


def _table(node: Node, tables: int) -> list[str]:
    """Lines of a table: cells side by side, every column as wide as its widest cell."""
    rows, before, todo = [], [], list(reversed(node.children))
    covered: list[int] = []  # by column, how many of the next rows a cell from above reaches into
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            if item.strip():
                before.append(_SPACES.sub(" ", item).strip())
        elif item.hidden:
            continue
        elif item.tag == "tr":
            cells = [c for c in item.children if isinstance(c, Node) and c.tag in ("td", "th") and not c.hidden]
            loose = [c for c in item.children if isinstance(c, str) and c.strip() or isinstance(c, Node) and c.tag not in ("td", "th")]
            if loose:  # browsers show what stands between cells before the table
                holder = Node("div", {})
                holder.children = loose
                before += _render(holder, tables)
            row = []
            for cell in cells:
                while len(row) < len(covered) and covered[len(row)]:
                    row.append([""])
                inner = Node("div", {})
                inner.children = cell.children
                row.append([line for line in _render(inner, tables) if line] or [""])
                row += [[""]] * (_span(cell, "colspan", 100) - 1)
                covered += [0] * (len(row) - len(covered))
                columns = slice(len(row) - _span(cell, "colspan", 100), len(row))
                covered[columns] = [_span(cell, "rowspan", 10_000)] * len(row[columns])
            covered = [max(0, rest - 1) for rest in covered]
            if row:
                rows.append(row)
        elif item.tag in ("thead", "tbody", "tfoot", "colgroup"):
            todo += reversed(item.children)
        else:
            before += _render(item, tables)
    widths = [0] * max(map(len, rows), default=0)
    for row in rows:
        for i, cell in enumerate(row):
            widths[i] = max(widths[i], *map(_width, cell))
    lines = [line for line in before if line]
    for row in rows:
        for k in range(max(map(len, row))):
            parts = [cell[k] if k < len(cell) else "" for cell in row]
            lines.append("  ".join(part + " " * (width - _width(part)) for part, width in zip(parts, widths)).rstrip())
    return lines


def visible_text(page: str | None) -> str:
    """Text that a reader of the page sees; a missing or empty page has none."""
    return "\n".join(_render(parse(page))).strip("\n") if page else ""


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with a column ``text`` in place of the markup.

    Pages that are NULL or empty have an empty text. An existing column ``text`` is
    replaced; repeated rows stay.
    """
    ship_package(pages.sparkSession)
    others = [c for c in pages.columns if c not in (html_col, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [visible_text(page.as_py()) for page in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], [*others, "text"])

    source = pages.select(html_col, *others)
    return source.mapInArrow(run, source.select(*others).withColumn("text", F.lit("")).schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of every row of ``pages``."""
    return extract_text(read_table(spark, tables_dir, "pages"))
