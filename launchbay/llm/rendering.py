"""The visible text of web pages, laid out as a browser would space it.

Tags are read in order into a tree of open elements. End tags that HTML lets
authors leave out are implied, invisible elements are skipped, and each
element is laid out when it closes: paragraphs get blank lines between them,
list items a bullet or number and indentation, table cells aligned columns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text, whatever it looks like, up to their end tag.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
INVISIBLE = set("head script style template title noscript iframe noembed noframes object audio video canvas svg "
                "math datalist select textarea".split())
#: Start tags that leave the head open.
IN_HEAD = set("html head base basefont bgsound link meta noframes noscript script style template title".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
BLOCKS = SPACED | set("html body div section article aside header footer nav main address form fieldset legend li dt "
                      "dd tr td th thead tbody tfoot caption figcaption details summary center dialog search".split())
#: What a start tag closes, and the elements that it doesn't look beyond.
CELLS, ROWS = {"td", "th"}, {"tr", "td", "th"}
GROUPS = {"thead", "tbody", "tfoot", "caption", "colgroup"}
IMPLIED = ({"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": (ROWS | {"caption"}, {"table"}), "body": ({"head"}, set())}
           | {cell: (CELLS, {"tr", "table"}) for cell in CELLS} | {group: (ROWS | GROUPS, {"table"}) for group in GROUPS})
PARAGRAPH_ENDS = BLOCKS - ROWS - GROUPS - {"html", "body", "legend", "summary"}
SCOPES = {"table", "td", "th", "caption", "button", "object", "template"}

_markup = re.compile(r"<(?:!--.*?(?:-->|\Z)|!\[CDATA\[.*?(?:\]\]>|\Z)|[!?][^>]*>?"
                     r"|(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)>)", re.S)
_attribute = re.compile(r"([^\s/>=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
_telling = re.compile(r"hidden|style|start", re.I)
_number = re.compile(r"\s*(\d{1,9})", re.A)
_space = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Block:
    lines: list[str]
    spaced: bool = False


@dataclass
class Element:
    tag: str
    hidden: bool = False
    number: int = 1
    parts: list = field(default_factory=list)  # text, None for a line break, Block, or a row's cells


def _attributes(text: str) -> dict[str, str]:
    """Values by lower-case name; of repeated names, the first counts."""
    found: dict[str, str] = {}
    if _telling.search(text):
        for name, *values in _attribute.findall(text):
            found.setdefault(name.lower(), unescape("".join(values)))
    return found


def _is_hidden(attributes: dict[str, str]) -> bool:
    """Whether the element's own attributes keep it off the screen. An inline
    display style outweighs the hidden attribute, as in browsers."""
    style: dict[str, str] = {}
    for declaration in attributes.get("style", "").lower().split(";"):
        name, _, value = declaration.partition(":")
        if value.strip() and ("!" in value or "!" not in style.get(name.strip(), "")):
            style[name.strip()] = value.strip()
    value = lambda name: style.get(name, "").partition("!")[0].strip()
    return (value("display") == "none" or value("visibility") in ("hidden", "collapse")
            or "hidden" in attributes and not value("display"))


def _lines(parts: list) -> list[str]:
    """Lay out inline text and blocks below each other."""
    lines: list[str] = []
    inline: list[str] = []
    gap = False

    def end_line(broken: bool = False) -> None:
        nonlocal gap
        text = _space.sub(" ", "".join(inline)).strip(" ")
        inline.clear()
        if text or broken:
            if gap and lines:
                lines.append("")
            lines.append(text)
            gap = False

    for part in parts:
        if isinstance(part, str):
            inline.append(part)
        elif part is None:
            end_line(broken=True)
        else:
            end_line()
            block = part if isinstance(part, Block) else Block(["  ".join(" ".join(c) for c in part)])
            if block.lines:
                if lines and (gap or block.spaced):
                    lines.append("")
                lines += block.lines
                gap = block.spaced
    end_line()
    return lines


def _table(parts: list) -> list[str]:
    """Rows whose cells start at the same column of text."""
    rows = [[" ".join(filter(None, cell)) for cell in part] for part in parts if isinstance(part, list)]
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        widths[:len(row)] = map(max, widths, map(len, row))
    table = iter([Block(["  ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip()]) for row in rows])
    return _lines([next(table) if isinstance(part, list) else part for part in parts])


def _close(stack: list[Element], lists: list[Element]) -> None:
    """Lay out the innermost element within its parent."""
    done, parent = stack.pop(), stack[-1]
    tag = done.tag
    if tag in ("ul", "ol"):
        lists.pop()
    if done.hidden or tag in INVISIBLE:
        return
    if tag in CELLS:
        parent.parts.append([_lines(done.parts)] if parent.tag == "tr" else Block(_lines(done.parts)))
    elif tag == "tr":
        parent.parts.append([cell for part in done.parts if isinstance(part, list) for cell in part])
    elif tag in ("thead", "tbody", "tfoot"):
        parent.parts += done.parts
    elif tag == "table":
        parent.parts.append(Block(_table(done.parts), True))
    elif tag == "pre":
        text = "".join("\n" if p is None else p if isinstance(p, str) else "\n".join(getattr(p, "lines", [])) for p in done.parts)
        parent.parts.append(Block(text.strip("\n").split("\n"), True))
    elif tag in ("li", "dd", "blockquote"):
        mark = "  "
        if tag == "li":
            mark = "- "
            if lists and lists[-1].tag == "ol":
                mark = f"{lists[-1].number}. "
                lists[-1].number += 1
        lines = _lines(done.parts)
        parent.parts.append(Block([(" " * len(mark) if i or tag != "li" else mark) + line if line else line
                                   for i, line in enumerate(lines)], tag == "blockquote"))
    elif tag in BLOCKS:
        parent.parts.append(Block(_lines(done.parts), tag in SPACED and not (tag in ("ul", "ol") and lists)))
    else:
        parent.parts += done.parts


def render(html: str) -> str:
    """All visible text of a page."""
    stack, lists, at = [Element("")], [], 0
    opened: Counter[str] = Counter()

    def close_through(tags: set[str], scope: set[str], innermost: bool = False) -> None:
        if not any(opened[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in scope:
                return
            if stack[depth].tag in tags:
                while len(stack) > depth:
                    opened[stack[-1].tag] -= 1
                    _close(stack, lists)
                if innermost:
                    return

    while at < len(html):
        found = _markup.search(html, at)
        text = html[at:found.start() if found else len(html)]
        if text:
            if stack[-1].tag == "head" and not text.isspace():
                close_through({"head"}, set())
            stack[-1].parts.append(unescape(text) if "&" in text else text)
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if tag == "br":
                stack[-1].parts.append(None)
            else:
                close_through({tag}, SCOPES - {tag, "table"} if tag in ROWS | GROUPS | {"table"} else SCOPES - {tag},
                              innermost=True)
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            close_through({"head"}, set())
        if tag in IMPLIED:
            close_through(*IMPLIED[tag])
        if tag in PARAGRAPH_ENDS:
            close_through({"p"}, SCOPES)
        if tag == "br":
            stack[-1].parts.append(None)
        elif tag == "hr":
            stack[-1].parts.append(Block(["---"], True))
        elif tag not in VOID:
            attributes = _attributes(found[3])
            start = _number.match(attributes.get("start", "")) if tag == "ol" else None
            stack.append(Element(tag, bool(attributes) and _is_hidden(attributes), int(start[1]) if start else 1))
            if tag in ("ul", "ol"):
                lists.append(stack[-1])
            opened[tag] += 1
            if tag in RAW:
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
                opened[tag] -= 1
                _close(stack, lists)
    while len(stack) > 1:
        _close(stack, lists)
    return "\n".join(_lines(stack[0].parts)).strip("\n")


def visible_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html") -> DataFrame:
    """One row per page: its id and ``text``, which is empty for null pages
    and for those without visible text."""

    @F.pandas_udf("string")
    def rendered(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([render(html or "") for html in batch], dtype=object)

    return pages.select(F.col(id_column), rendered(F.col(html_column)).alias("text"))
