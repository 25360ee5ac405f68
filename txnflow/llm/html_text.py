"""Turn web pages into the text a reader sees, laid out by lines.

A tree builder follows the page's tags and adds those that HTML implies.  Each element that
lays out its own content (list items, tables and their cells) collects it and hands the
finished text to its parent when it closes, so the depth of a page costs no recursion.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.arrays import slices

VOID = set("area base br col embed hr img input link meta source track wbr".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
BLOCK = SPACED | set("address article aside body center dd details dialog div dt fieldset figcaption footer form header hr html legend li main nav option section summary tr".split())
HIDDEN = set("head title style script template noscript iframe object audio video canvas svg datalist".split())
CELLS = {"td", "th"}
#: What an opening tag closes first, and the elements it doesn't look beyond.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}),
    "dd": ({"dt", "dd"}, {"dl", "table"}),
    "option": ({"option"}, {"select", "table"}),
    "td": (CELLS, {"table"}),
    "th": (CELLS, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "body": ({"head"}, set()),
}
IN_HEAD = set("base link meta title style script template noscript".split())
WIDEST = 40
MOST_INDENT = 80
_SPACE = re.compile(r"[ \t\n\r\f]+")
_LINE = re.compile(r"(?<=\n)(?=[^\n])")
_STYLE = re.compile(r"(display|visibility)\s*:\s*([a-z-]+)", re.I)


@dataclass
class Part:
    """Finished content that hangs from a mark: what follows its first line is indented under it.

    The indent is only added when the text is put together, so deep nesting costs no copies."""

    mark: str
    items: list[str | int | Part]


class Flow:
    """Text under construction: pieces of text, marked parts, and numbers for line breaks due between them."""

    def __init__(self) -> None:
        self.items: list[str | int | Part] = []
        self.rows: list[list[tuple[str, int]]] = []

    def text(self, text: str, kept: bool) -> None:
        if not kept:
            text = _SPACE.sub(" ", text)
            last = self.items[-1] if self.items else 1
            if text[:1] == " " and (isinstance(last, int) or isinstance(last, str) and last[-1] in " \n"):
                text = text[1:]
        if text:
            self.items.append(text)

    def space(self, breaks: int) -> None:
        if self.items and isinstance(self.items[-1], int):
            self.items[-1] = max(self.items[-1], breaks)
        elif self.items:
            self.items.append(breaks)

    def marked(self, mark: str) -> Part | None:
        """The content as a part, or None if there is none."""
        items = self.items
        while items and (isinstance(items[-1], int) or isinstance(items[-1], str) and not items[-1].rstrip(" \n")):
            items.pop()
        if items and isinstance(items[-1], str):
            items[-1] = items[-1].rstrip(" \n")
        first = next((i for i, x in enumerate(items) if isinstance(x, Part) or isinstance(x, str) and x.strip("\n")), len(items))
        items = items[first:]
        if items and isinstance(items[0], str):
            items[0] = items[0].lstrip("\n")
        return Part(mark, items) if items else None

    def finish(self) -> str:
        out: list[str] = []
        new_line = False
        around = [(iter(self.items), 0)]
        while around:
            items, indent = around[-1]
            item = next(items, None)
            if item is None:
                around.pop()
            elif isinstance(item, int):
                out[-1] = out[-1].rstrip(" ")
                out.append("\n" * item)
                new_line = True
            else:
                pad = " " * min(indent, MOST_INDENT)
                text = item.mark if isinstance(item, Part) else item
                if new_line and text[0] != "\n":
                    out.append(pad)
                out.append(_LINE.sub(pad, text))
                new_line = text[-1] == "\n"
                if isinstance(item, Part):
                    around.append((iter(item.items), indent + len(item.mark)))
        return "".join(out).strip("\n").rstrip(" ")


@dataclass
class Element:
    tag: str
    shown: bool
    visible: bool
    kept: bool
    flow: Flow
    own: bool = False
    number: int | None = None
    wide: int = 1


def lay_out_table(rows: list[list[tuple[str, int]]]) -> str:
    """Rows of cells with aligned columns.  Lines over ``WIDEST`` characters don't widen a column."""
    widths: Counter[int] = Counter()
    for row in rows:
        at = 0
        for text, wide in row:
            if wide == 1:
                widths[at] = max([widths[at], *(len(x) for x in text.split("\n") if len(x) <= WIDEST)])
            at += wide
    lines = []
    for row in rows:
        cells = [text.split("\n") for text, _ in row]
        for i in range(max(map(len, cells), default=0)):
            line, at = "", 0
            for (_, wide), cell in zip(row, cells):
                width = sum(widths[at + j] for j in range(wide)) + 2 * (wide - 1)
                line += (cell[i] if i < len(cell) else "").ljust(width) + "  "
                at += wide
            lines.append(line.rstrip())
    return "\n".join(lines)


@dataclass
class Page(HTMLParser):
    """Builds one page; :meth:`finish` returns its text."""

    stack: list[Element] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Flow()
        self.stack = [Element("", True, True, False, self.root)]
        self.open: Counter[str] = Counter()

    def _close(self, tags: set[str], bounds: set[str]) -> None:
        """Close the innermost of ``tags`` and all inside it, unless a bound comes first."""
        if not any(self.open[t] for t in tags):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in tags:
                while len(self.stack) > i:
                    self._pop()
                return
            if self.stack[i].tag in bounds:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        if tag in BLOCK:
            self._close({"p"}, {"td", "th", "table", "li", "button"} - {tag})
        if self.open["head"] and tag not in IN_HEAD and not any(self.open[t] for t in IN_HEAD):
            self._close({"head"}, set())
        parent = self.stack[-1]
        if tag == "br":
            if parent.shown and parent.visible:
                parent.flow.items.append("\n")
            return
        if tag in VOID:
            if tag == "hr" and parent.shown:
                parent.flow.space(1)
            return
        self._push(tag, dict(attrs), parent)

    def _push(self, tag: str, attrs: dict[str, str | None], parent: Element) -> None:
        style = dict((a.lower(), b.lower()) for a, b in _STYLE.findall(attrs.get("style") or ""))
        shown = parent.shown and tag not in HIDDEN and "hidden" not in attrs and style.get("display") != "none"
        if tag == "dialog" and "open" not in attrs or parent.tag == "details" and parent.number == 0 and tag != "summary":
            shown = False
        visible = parent.visible if "visibility" not in style else style["visibility"] not in ("hidden", "collapse")
        own = tag in CELLS or tag in ("li", "table", "blockquote")
        element = Element(tag, shown, visible, parent.kept or tag in ("pre", "textarea"), Flow() if own else parent.flow, own)
        if tag == "ol":
            start = attrs.get("start") or "1"
            element.number = int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1
        elif tag == "details":
            element.number = int("open" in attrs)
        elif tag in CELLS:
            wide = attrs.get("colspan") or "1"
            element.wide = min(1000, max(1, int(wide))) if re.fullmatch("[0-9]{1,9}", wide) else 1
        elif tag == "tr" and (table := self._table()):
            table.flow.rows.append([])
        if tag in BLOCK and shown and not own:
            parent.flow.space(1 + (tag in SPACED))
        self.stack.append(element)
        self.open[tag] += 1

    def _table(self) -> Element | None:
        if self.open["table"]:
            return next(e for e in reversed(self.stack) if e.tag == "table")
        return None

    def _pop(self) -> None:
        element = self.stack.pop()
        self.open[element.tag] -= 1
        parent = self.stack[-1]
        if not element.own:
            if element.tag in BLOCK and element.shown:
                parent.flow.space(1 + (element.tag in SPACED))
            return
        if not element.shown:
            return
        if element.tag in ("li", "blockquote"):
            mark = "  " if element.tag == "blockquote" else "- "
            around = next((e for e in reversed(self.stack) if e.tag in ("ul", "ol")), None) if element.tag == "li" else None
            if around and around.number is not None:
                mark = f"{around.number}. "
                around.number += 1
            text = element.flow.marked(mark)
        else:
            text = element.flow.finish()
        if element.tag in CELLS and (table := self._table()):
            table.flow.rows = table.flow.rows or [[]]
            table.flow.rows[-1].append((text, element.wide))
            return
        if element.tag == "table":
            text = "\n".join(x for x in (text, lay_out_table(element.flow.rows)) if x)
        if text:
            parent.flow.space(1 + (element.tag in SPACED))
            parent.flow.items.append(text)
            parent.flow.space(1 + (element.tag in SPACED))

    def handle_endtag(self, tag: str) -> None:
        if tag == "p" and not self.open["p"]:
            self.stack[-1].flow.space(2)
        elif tag == "br":
            self.handle_starttag("br", [])
        else:
            self._close({tag}, set() if tag in ("table", "body", "html") else {"table"} if tag in CELLS | {"tr"} else CELLS)

    def handle_data(self, data: str) -> None:
        top = self.stack[-1]
        if top.tag == "head" and data.strip():
            self._close({"head"}, set())
            top = self.stack[-1]
        if top.shown and top.visible and not (top.tag == "details" and top.number == 0):
            top.flow.text(data, top.kept)

    def finish(self) -> str:
        self.close()
        while len(self.stack) > 1:
            self._pop()
        return self.root.finish()


def page_text(html: str | None) -> str:
    """All visible text of a page."""
    page = Page()
    page.feed((html or "").replace("\0", ""))
    return page.finish()


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """The visible text of every page: its id and ``text``.

    Blocks stand on lines of their own, paragraphs and the like with an empty line between;
    list items are marked and indented, by ``MOST_INDENT`` at most; table cells are aligned in columns.  What scripts,
    styles, the head, closed details or hidden elements hold is left out.  A null or empty
    page gives an empty text, and text without any tag is returned with its white space
    joined.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                texts = [page_text(h) for h in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["id", "text"])

    rows = pages.select(F.col(id_column).alias("id"), F.col(html_column).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(extract, f"id {kind}, text string").withColumnRenamed("id", id_column)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
