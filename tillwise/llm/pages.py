"""Visible text of web pages, laid out as a reader sees it."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame

from tillwise.llm.words import text_udf

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>?|<[!?/][^>]*>?""", re.S)
SPAN = re.compile(r"""\bcolspan\s*=\s*["']?\s*(\d{1,4})""", re.I)
ATTRIBUTE = re.compile(r"""([^\s/=][^\s/=]*)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
MAY_HIDE = re.compile("hidden|none", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript noframes template iframe".split())
UNSEEN = frozenset("head title script style template noscript noframes iframe datalist object audio video canvas desc metadata defs annotation annotation-xml".split())
IN_HEAD = frozenset("base basefont bgsound link meta title script style template noscript noframes".split())
#: Blank lines that an element keeps around itself: 2 for a paragraph's distance, 1 for a line of its own.
DISTANCE = {t: 2 for t in "p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr fieldset".split()} | {
    t: 1 for t in "div li dt dd tr section article header footer nav aside main form address caption figcaption body html option".split()}
#: Open elements that a start tag ends, and the elements beyond which it has no effect.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "caption"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
    "option": ({"option"}, {"select"}),
} | {t: ({"p"}, {"td", "th", "li", "table", "button"}) for t, n in DISTANCE.items() if n == 2 or t in {"div", "section", "article", "nav"}}


class Element:
    __slots__ = ("tag", "hidden", "span", "children")

    def __init__(self, tag: str, hidden: bool = False, span: int = 1):
        self.tag, self.hidden, self.span, self.children = tag, hidden, span, []


def hides(attributes: str) -> bool:
    """Whether a start tag hides its element, by the attribute hidden or by its style."""
    if not MAY_HIDE.search(attributes):
        return False
    values = {name.lower(): value for name, value in reversed(ATTRIBUTE.findall(attributes))}  # the first of a name counts
    style = unescape(values.get("style", "").strip("\"'")).lower()
    rules = {name.strip(): value.strip() for name, _, value in (rule.partition(":") for rule in style.split(";"))}
    return "hidden" in values or rules.get("display", "").startswith("none") or rules.get("visibility", "").startswith("hidden")


def build_tree(html: str) -> Element:
    """Elements and texts of a page, with missing end tags supplied.

    A tag with a quote that never closes ends at the next ``>``; where there is
    none, the rest of the page is text. So no part is searched again and again.
    """
    root = Element("#root")
    stack, at, opened = [root], 0, Counter()

    def close(tags: set[str], scope: set[str]) -> None:
        if not any(opened[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                opened.subtract(element.tag for element in stack[depth:])
                del stack[depth:]
                return
            if stack[depth].tag in scope:
                return

    def add(text: str) -> None:
        if stack[-1].tag == "head" and not text.isspace():
            opened[stack.pop().tag] -= 1
        stack[-1].children.append(unescape(text))

    while match := MARKUP.search(html, at):
        if match.start() > at:
            add(html[at:match.start()])
        at, (slash, tag, attributes) = match.end(), match.groups()
        if html[at - 1] != ">" and not html.startswith("<!--", match.start()):
            end = html.find(">", match.end(2) if tag else at)
            if end < 0:
                at = match.start()
                break
            at, attributes = end + 1, html[match.end(2):end]
        if not tag:
            continue
        tag = tag.lower()
        if slash:
            close({tag}, set() if tag in ("table", "body", "html") else {"table"} - {tag})
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            opened[stack.pop().tag] -= 1
        if tag in ENDS:
            close(*ENDS[tag])
        span = SPAN.search(attributes) if tag in ("td", "th") else None
        element = Element(tag, tag in UNSEEN or hides(attributes), min(1000, max(1, int(span[1]))) if span else 1)
        stack[-1].children.append(element)
        if tag in RAW:
            end = re.compile(f"</{tag}[^>]*>?", re.I).search(html, at)
            element.children.append(unescape(html[at:end.start() if end else len(html)]))
            at = end.end() if end else len(html)
        elif tag not in VOID:
            stack.append(element)
            opened[tag] += 1
    if at < len(html):
        add(html[at:])
    return root


class Lines:
    """Text under construction: collapsed white space, pending distances and list markers."""

    def __init__(self):
        self.parts, self.gap, self.space, self.marker, self.indent = [], 0, False, "", 0

    def block(self, distance: int) -> None:
        self.gap, self.space = max(self.gap, distance), False

    def put(self, text: str) -> None:
        if self.parts and self.gap:
            self.parts.append("\n" * self.gap)
        if self.gap or not self.parts:
            text = (self.marker or " " * self.indent) + text
            self.marker = ""
        elif self.space:
            text = " " + text
        self.parts.append(text)
        self.gap, self.space = 0, False

    def flow(self, text: str) -> None:
        words = text.split()
        self.space |= text[:1].isspace()
        if words:
            self.put(" ".join(words))
            self.space = text[-1:].isspace()

    def __str__(self) -> str:
        return "".join(self.parts)


def aligned(rows: list[list[str]], widest: int = 60) -> list[str]:
    """Rows of cells as lines whose columns stand below each other; cells beyond ``widest`` are not padded to."""
    cells = [[cell.split("\n") for cell in row] for row in rows]
    widths = [min(widest, max(len(line) for cell in column for line in cell)) for column in zip_longest(*cells, fillvalue=[""])]
    return ["  ".join(part.ljust(w) for part, w in zip(line, widths)).rstrip()
            for row in cells for line in zip_longest(*row, fillvalue="")]


def render(root: Element) -> str:
    """All visible text below ``root``. Walks with its own stack: pages may nest deeper than Python calls."""
    out, tables, lists, work = [Lines()], [], [], [root]
    while work:
        node = work.pop()
        if isinstance(node, str):
            out[-1].flow(node)
            continue
        if callable(node):
            node()
            continue
        if node.hidden:
            continue
        tag, distance = node.tag, DISTANCE.get(node.tag, 0)
        lines = out[-1]
        if tag == "br":
            lines.gap, lines.space = lines.gap + (lines.gap < 2), False
            continue
        if tag == "pre":
            lines.block(2)
            text = "".join(plain(node)).strip("\n")
            for line in text.split("\n") if text.strip() else []:
                lines.put(line)
                lines.block(1)
            lines.block(2)
            continue
        if tag in ("td", "th") and tables:
            out.append(Lines())
            if not tables[-1]:
                tables[-1].append([])
            # A cell that spans columns leaves the others empty, so later cells stay below their heads.
            work.append(lambda row=tables[-1][-1], span=node.span: row.extend([str(out.pop()), *[""] * (span - 1)]))
        elif distance:
            nested = tag in ("ul", "ol") and bool(lists)
            lines.block(1 if nested else distance)
            if tag in ("ul", "ol"):
                lists.append([tag, 0])
                work.append(lambda n=1 if nested else distance, to=lines: (lists.pop(), to.block(n)))
            elif tag == "li" and lists:
                lists[-1][1] += 1
                mark = "- " if lists[-1][0] == "ul" else f"{lists[-1][1]}. "
                before = lines.indent
                lines.marker, lines.indent = " " * before + mark, before + len(mark)
                work.append(lambda to=lines, n=before: (setattr(to, "indent", n), setattr(to, "marker", ""), to.block(1)))
            elif tag == "table":
                tables.append([])

                def finish(to: Lines = lines) -> None:
                    for line in aligned([row for row in tables.pop() if any(row)]):
                        to.put(line)
                        to.block(1)
                    to.block(2)

                work.append(finish)
            elif tag == "tr" and tables:
                tables[-1].append([])
            else:
                work.append(lambda to=lines, n=distance: to.block(n))
        work.extend(reversed(node.children))
    return str(out[0])


def plain(node: Element) -> list[str]:
    """The visible texts below a node as they stand, for preformatted text."""
    texts, work = [], [node]
    while work:
        item = work.pop()
        if isinstance(item, str):
            texts.append(item)
        elif item.tag == "br":
            texts.append("\n")
        elif not item.hidden:
            work.extend(reversed(item.children))
    return texts


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the visible text of column ``html`` in a new column ``text``; ``html`` goes.

    Scripts, styles, heads and hidden elements are left out and everything else
    stays: navigation and advertisements are text too. A null page has null
    text, an empty one empty text. A column named text is replaced.
    """
    read = text_udf(lambda html: pd.Series([None if h is None else render(build_tree(h)) for h in html], dtype=object), "string")
    return pages.withColumn("text", read("html")).drop("html")
