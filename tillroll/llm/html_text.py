"""The visible text of web pages, laid out as a reader sees it.

A tree builder turns the tags of a page, with the ones its author left out, into a
well-formed sequence of element starts, texts and element ends. A renderer follows that
sequence: it skips what a browser doesn't show, separates blocks, marks list items and
aligns the cells of tables.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.text_bytes import text_slices
from tillroll.sources.tables import read_table

# Comments, declarations and tags. Quotes hold a ">" only where they open an attribute's value.
_TOKEN = re.compile(r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)
    ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)|=)*+)(?:>|\Z)""", re.S | re.X)
_ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_SPACES = re.compile(r"[ \t\n\r\f]+")

# Elements without content, elements whose content is text only, and elements never shown.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
_UNSEEN = frozenset("""head title script style template noscript iframe noembed noframes datalist object video audio canvas
    defs desc metadata""".split())
# What can stand in a head; anything else closes it.
_HEAD = frozenset("base link meta noscript script style template title".split())
# Blocks, and those of them that stand apart by an empty line.
_BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tr ul""".split())
_APART = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
# What a start tag closes if it is open: element -> (elements closed, elements that shield them).
_CLOSES = {name: (frozenset({"p"}), frozenset("td th caption button table".split())) for name in _BLOCKS - {"body", "html", "li", "tr", "dd", "dt"}} | {
    "li": (frozenset({"li"}), frozenset("ul ol menu dir td th table".split())),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl", "td", "th", "table"})),
    "dd": (frozenset({"dt", "dd"}), frozenset({"dl", "td", "th", "table"})),
    "tr": (frozenset({"tr", "caption"}), frozenset({"table"})),
    "td": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    "th": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    "tbody": (frozenset({"thead", "tbody", "tfoot", "caption"}), frozenset({"table"})),
    "tfoot": (frozenset({"thead", "tbody", "caption"}), frozenset({"table"})),
    "option": (frozenset({"option"}), frozenset({"select"})),
    "body": (frozenset({"head"}), frozenset()),
}


def _tree_events(page: str) -> Iterator[tuple[str, str, str]]:
    """('start', element, attributes), ('text', text, '') and ('end', element, '') in nested order."""
    opened: list[str] = []
    held: dict[str, int] = {}  # how many of each element are open

    def close_to(depth: int) -> Iterator[tuple[str, str, str]]:
        while len(opened) > depth:
            held[opened[-1]] -= 1
            yield "end", opened.pop(), ""

    def innermost(names: frozenset[str], shields: frozenset[str]) -> int | None:
        if any(held.get(name) for name in names):
            for depth in range(len(opened) - 1, -1, -1):
                if opened[depth] in names:
                    return depth
                if opened[depth] in shields:
                    return None
        return None

    at = 0
    while at < len(page):
        tag = _TOKEN.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        if text and opened and opened[-1] == "head" and not text.isspace():
            yield from close_to(len(opened) - 1)
        if text:
            yield "text", text, ""
        if tag is None:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            depth = innermost(frozenset({name}), frozenset() if name in ("table", "body", "html") else frozenset({"table"}))
            if depth is not None:
                yield from close_to(depth)
            continue
        if held.get("head") and (name in _BLOCKS or opened[-1] == "head" and name not in _HEAD):
            yield from close_to(opened.index("head"))
        closed, shields = _CLOSES.get(name, (frozenset(), frozenset()))
        depth = innermost(closed, shields)
        if depth is not None:
            yield from close_to(depth)
        yield "start", name, tag[3]
        if name in _VOID:
            yield "end", name, ""
        elif name in _RAW:
            end = re.compile(rf"</{re.escape(name)}[\s/>]|\Z", re.I).search(page, at)
            yield "text", page[at:end.start()], ""
            yield "end", name, ""
            rest = page.find(">", end.start())
            at = len(page) if rest < 0 else rest + 1
        else:
            opened.append(name)
            held[name] = held.get(name, 0) + 1
    yield from close_to(0)


def _hidden(name: str, attributes: str) -> bool:
    if name in _UNSEEN:
        return True
    if "hidden" not in attributes.lower() and "none" not in attributes.lower() and "collapse" not in attributes.lower():
        return False
    found = {key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)}
    return ("hidden" in found or bool(_HIDING_STYLE.search(html.unescape(found.get("style", ""))))
            or name == "input" and found.get("type", "").lower() == "hidden")


def _span(attributes: str, name: str, most: int) -> int:
    """How many columns or rows a table cell takes."""
    found = re.search(rf"\b{name}\s*=\s*[\"']?\s*(\d{{1,9}})", attributes, re.I)
    return min(max(int(found[1]), 1), most) if found else 1


class _Layout:
    """Lines of one flow of text: the page, or one table cell."""

    def __init__(self):
        self.lines: list[str] = []
        self._line: list[str] = []
        self._gap = False
        self.lists: list[int | None] = []  # per open list: its next number, None for bullets
        self._marker = ""
        self._broken = False  # whether a br ended the last line

    def write(self, text: str, as_is: bool) -> None:
        if as_is:
            first, *others = text.split("\n")
            self._line.append(first)
            for line in others:
                self.break_line(always=True)
                self._line.append(line)
        elif text := _SPACES.sub(" ", text):
            if text != " " or self._line:
                self._line.append(text)
                self._broken = False

    def has_text(self) -> bool:
        return any(part.strip() for part in self._line)

    def line_end(self) -> None:
        """A br: the first ends the line, another right after it leaves a line empty."""
        if self.has_text():
            self.break_line()
            self._broken = True
        elif self._broken:
            self._gap = True

    def break_line(self, apart: bool = False, always: bool = False) -> None:
        text = "".join(self._line)
        text = text.rstrip() if always else _SPACES.sub(" ", text).strip()
        if text or always:
            if self._gap and self.lines:
                self.lines.append("")
            self._gap = False
            self.lines.append("  " * max(0, len(self.lists) - 1) + self._marker + text)
            self._marker = ""
        self._line = []
        self._broken = False
        self._gap = self._gap or apart

    def item(self) -> None:
        self.break_line()
        number = self.lists[-1] if self.lists else None
        self._marker = "- " if number is None else f"{number}. "
        if number is not None:
            self.lists[-1] = number + 1

    def table(self, rows: list[list[tuple[list[str], int, int]]]) -> None:
        """Rows of cells (lines, columns taken, rows taken) under one another, each column as wide as its cells.

        A row with a cell of several lines is laid out cell after cell instead.
        """
        widths: list[int] = []
        taken: dict[int, int] = {}  # columns that cells of earlier rows reach into: for how many more rows
        placed = []
        for row in rows:
            column, cells = 0, []
            blocked, taken = taken, {at: left - 1 for at, left in taken.items() if left > 1}
            for lines, columns, down in row:
                while column in blocked:
                    column += 1
                cells.append((column, columns, lines))
                if down > 1:
                    taken |= {at: down - 1 for at in range(column, column + columns)}
                column += columns
            placed.append(cells)
        aligned = [cells for cells in placed if all(len(lines) < 2 for *_, lines in cells)]
        # Cells of one column first; wider ones then stretch their last column if they have to.
        for column, columns, lines in sorted((cell for cells in aligned for cell in cells), key=lambda cell: cell[1]):
            widths += [0] * (column + columns - len(widths))
            room = sum(widths[column:column + columns - 1]) + 2 * (columns - 1)
            widths[column + columns - 1] = max(widths[column + columns - 1], len("".join(lines)) - room)
        begins = [0]
        for width in widths:
            begins.append(begins[-1] + width + 2)
        self.break_line(apart=True)
        for cells in placed:
            if all(len(lines) < 2 for *_, lines in cells):
                line = ""
                for column, _, lines in cells:
                    line = line.ljust(begins[column]) + "".join(lines)
                self._add([line.rstrip()] if line.strip() else [])
            else:
                for *_, lines in cells:
                    self._add(lines)
        self._gap = True

    def _add(self, lines: list[str]) -> None:
        if lines:
            self.lines += [""] * (self._gap and bool(self.lines)) + lines
            self._gap = len(lines) > 1


def page_text(page: str) -> str:
    """All visible text of an HTML page; see ``extract_text`` for the layout."""
    flows, tables, unseen, preserved = [_Layout()], [], 0, 0
    spans: list[tuple[int, int]] = []  # of the open table cells
    choices: list[list[tuple[bool, str]]] = []  # per open select: its options, and whether they are selected
    stack: list[bool] = []
    for kind, value, attributes in _tree_events(page):
        flow = flows[-1]
        if kind == "text":
            if not unseen:
                flow.write(html.unescape(value).replace("\xa0", " "), preserved > 0)
        elif kind == "start":
            stack.append(_hidden(value, attributes))
            unseen += stack[-1]
            if unseen:
                continue
            preserved += value == "pre"
            if value == "br":
                flow.line_end()
            elif value == "select":
                choices.append([])
                flows.append(_Layout())
            elif value == "option" and choices:
                choices[-1].append(("selected" in {key.lower() for key, _ in _ATTRIBUTE.findall(attributes)}, ""))
                flows.append(_Layout())
            elif value == "text":  # of a drawing
                flow.write(" ", False)
            elif value == "table":
                flow.break_line(apart=True)
                tables.append([])
            elif value == "tr" and tables:
                tables[-1].append([])
            elif value in ("td", "th") and tables:
                if not tables[-1]:
                    tables[-1].append([])
                flows.append(_Layout())
                spans.append((_span(attributes, "colspan", 1000), _span(attributes, "rowspan", 65534)))
            elif value == "li":
                flow.item()
            elif value in _BLOCKS:
                flow.break_line(apart=value in _APART and not (flow.lists and value in ("ul", "ol")))
            if value in ("ul", "ol", "menu", "dir"):
                flow.lists.append(1 if value == "ol" else None)
        else:
            was_unseen, own = unseen > 0, stack.pop()
            unseen -= own
            if was_unseen:
                continue
            if value == "option" and choices:
                flow.break_line()
                choices[-1][-1] = (choices[-1][-1][0], " ".join(flows.pop().lines))
            elif value == "select" and choices:
                # The last selected option shows, or else the first.
                flows.pop()
                options = choices.pop()
                shown = [text for selected, text in options if selected][-1:] or [text for _, text in options[:1]]
                flows[-1].write("".join(shown), False)
            elif value in ("td", "th") and tables and len(flows) > 1:
                flow.break_line()
                tables[-1][-1].append((flows.pop().lines, *spans.pop()))
            elif value == "table" and tables:
                flow.table(tables.pop())
            elif value in _BLOCKS and value not in ("tr", "hr"):
                flow.break_line(apart=value in _APART and len(flow.lists) < 2, always=value == "pre" and flow.has_text())
            if value in ("ul", "ol", "menu", "dir") and flow.lists:
                flow.lists.pop()
            preserved -= value == "pre"
    flows[0].break_line()
    return "\n".join(flows[0].lines).strip("\n")


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the visible text of every page in ``pages`` (page_id, url, html).

    Blocks stand on lines of their own, paragraphs, headings, lists and tables with an empty
    line around them; items begin with ``- `` or their number, indented by level; table cells
    line up in columns, two spaces apart, unless they hold several lines, which then follow one
    another; ``pre`` keeps its white space. Of a choice, the selected
    option shows. The head, scripts, styles and elements hidden by attribute or style are left out. A NULL or empty page has
    an empty text; a page without tags is its text. Rows are taken one by one, so repeated
    rows and NULL ids stay.
    """
    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in text_slices(batches, "html"):
            texts = [page_text(page or "") for page in rows.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    chosen = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    return chosen.mapInArrow(render, f"page_id {chosen.schema['page_id'].dataType.simpleString()}, url string, text string")


def visible_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of all pages of a data folder."""
    return extract_text(read_table(spark, data_dir, "pages"))
