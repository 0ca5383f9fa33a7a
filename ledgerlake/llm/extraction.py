"""Main text of web pages from a probabilistic model of the element tree.

Every element either holds main text or does not.  How likely that is depends
on the element itself (tag, names, links, amount of text) and on its parent.
Messages passed from the leaves up to the root and back down give each
element's marginal probability, and the blocks of the likely ones make the text.
All probabilities are counted on labelled pages.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm.labelled_pages import PAGES
from ledgerlake.session import ship_by_value

# As in browsers, a quote opens a value only after "=", and a tag that never ends runs to the end of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?+)*+)(?:>|\Z)""", re.S | re.I)
ATTRIBUTE = re.compile(r"""(?<![\w-])([\w-]++)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
NAME_PART = re.compile(r"[a-z]+")
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An element of the first kind ends an open one of the second kind, unless one of the third lies between.
ENDS = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
        "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
SCOPE = frozenset("table td th button object body html".split())


class Element:
    __slots__ = ("tag", "names", "parent", "text", "linked", "label")

    def __init__(self, tag: str, names: frozenset, parent: int, label: bool | None):
        self.tag, self.names, self.parent, self.label = tag, names, parent, label
        self.text = self.linked = 0


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Elements in page order (a parent before its children), and text blocks with their element.

    Inline elements belong to the block around them.  A new block ends an open
    paragraph, as browsers do; end tags without a start are skipped.
    """
    elements, blocks = [Element("page", frozenset(), -1, None)], []
    stack, links, pending = [(0, "page")], 0, []
    # depths of the open elements of each tag; 0, the page itself, stands for none
    open_at = defaultdict(lambda: [0])

    def flush():
        text = " ".join("".join(pending).split())
        pending.clear()
        if text:
            blocks.append((stack[-1][0], text))

    def close(tags, within=()):
        depth = max(open_at[tag][-1] for tag in tags)
        if depth > max((open_at[tag][-1] for tag in within), default=0):
            for _, tag in stack[depth:]:
                open_at[tag].pop()
            del stack[depth:]

    def add_text(raw: str):
        if raw:
            text = html.unescape(raw)
            pending.append(text)
            size = len(text.strip())
            elements[stack[-1][0]].text += size
            elements[stack[-1][0]].linked += size * (links > 0)

    at = 0
    for match in MARKUP.finditer(page):
        add_text(page[at:match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            links = max(0, links + (-1 if match[2] else 1)) if tag == "a" else links
            if tag == "br":
                pending.append(" ")
            continue
        flush()
        links = 0
        if match[2]:
            close((tag,))
            continue
        if tag in ENDS:
            close(*(names.split() for names in ENDS[tag]))
        else:
            close(("p",), SCOPE)
        given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(match[4])} if match[4] else {}
        names = frozenset(NAME_PART.findall(" ".join(given.get(k, "") for k in ("class", "id", "role")).lower()))
        parent = stack[-1][0]
        label = given["data-main"] == "1" if "data-main" in given else elements[parent].label
        elements.append(Element(tag, names, parent, label))
        if tag not in VOID:
            open_at[tag].append(len(stack))
            stack.append((len(elements) - 1, tag))
    add_text(page[at:])
    flush()
    return elements, blocks


def signs(element: Element) -> list[tuple[str, str]]:
    """What the model sees of an element."""
    text = element.text
    seen = [("tag", element.tag), *(("name", name) for name in element.names)]
    if text:
        seen += [("size", str(min(text.bit_length() // 2, 4))), ("linked", str(round(2 * element.linked / text)))]
    return seen


class PageModel:
    """Potentials counted on labelled pages, in log odds and probabilities of holding main text."""

    def __init__(self, pages=PAGES):
        counts = {True: Counter(), False: Counter()}
        step = np.ones((2, 2))
        for page in pages:
            elements, _ = parse(page)
            for element in elements[1:]:
                label = bool(element.label)
                counts[label].update(signs(element))
                counts[label].update({(kind, "*"): 1 for kind, _ in signs(element)})
                step[int(bool(elements[element.parent].label)), int(label)] += 1
        self.step = step / step.sum(axis=1, keepdims=True)
        self.odds = {}
        for kind, value in {*counts[True], *counts[False]}:
            yes, no = (counts[k][kind, value] + 0.5 for k in (True, False))
            if value != "*":
                self.odds[kind, value] = yes / (counts[True][kind, "*"] + 1) / (no / (counts[False][kind, "*"] + 1))

    def marginals(self, elements: list[Element]) -> list[float]:
        """Probability of main text per element, by messages up to the root and down again."""
        (stay_out, go_in), (go_out, stay_in) = self.step.tolist()
        out, inside = [1.0] * len(elements), [1.0] * len(elements)
        up = [(1.0, 1.0)] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            for sign in signs(elements[i]):
                inside[i] *= self.odds.get(sign, 1.0)
            a, b = out[i], inside[i]
            scale = 1.0 / (a + b)
            out[i], inside[i] = a, b = a * scale, b * scale
            up[i] = message = (stay_out * a + go_in * b, go_out * a + stay_in * b)
            parent = elements[i].parent
            a, b = out[parent] * message[0], inside[parent] * message[1]
            scale = 1.0 / (a + b)
            out[parent], inside[parent] = a * scale, b * scale
        # the page itself holds no main text
        belief = [(1.0, 0.0)] * len(elements)
        for i in range(1, len(elements)):
            a, b = belief[elements[i].parent]
            a, b = a / up[i][0], b / up[i][1]
            a, b = out[i] * (a * stay_out + b * go_out), inside[i] * (a * go_in + b * stay_in)
            belief[i] = (a / (a + b), b / (a + b))
        return [b for _, b in belief]

    def extract(self, page: str | None) -> str:
        """Main blocks in page order, one line each."""
        elements, blocks = parse(page or "")
        main = self.marginals(elements) if blocks else []
        return "\n".join(text for i, text in blocks if main[i] > 0.5)


def main_text(model: PageModel):
    """Column function: html to main text; empty for null and for pages without any."""
    ship_by_value(sys.modules[__name__])

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([model.extract(page.as_py()) for page in pages], pa.string())

    return F.arrow_udf(extract, "string")


def extract_pages(pages: DataFrame, markup: str = "html") -> DataFrame:
    """``pages`` with the main text of each as ``text``."""
    return pages.withColumn("text", main_text(PageModel())(markup))


def extract_pages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = extract_pages(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
