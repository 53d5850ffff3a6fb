"""Main text of web pages from a tree-structured graphical model.

Every block element and every run of text is a node that is article text,
surroundings, or a mix of both. A node's state depends on its parent's state,
and its tag, names, links and amount of text depend on its own. Passing
messages from the leaves to the root and back gives each text's probability of
belonging to the article. All probabilities are counted on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from barcast.llm.page_layouts import example_pages
from barcast.sources.tables import read_table

STATES = range(3)
AROUND, ARTICLE, MIXED = STATES
SMOOTHING = 0.3

#: Elements inside a line of text; all others start a new block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = set("head script style template noscript title textarea select datalist option svg math iframe object audio video canvas".split())
#: Elements that may stand in a page's head; any other ends a head that was left open.
HEAD_ONLY = set("base link meta noscript script style template title".split())
#: Elements that end at once when their start tag has a closing slash.
FOREIGN = set("svg math".split())
#: Elements that end when the next one of the same group starts.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "p": {"p"}}
#: Elements that an unclosed element of such a group does not reach beyond.
SCOPES = set("ul ol dl table body html article section div main".split())


class Tree(HTMLParser):
    """The blocks and text runs of a page in page order, parents before children.

    End tags may be missing where HTML allows it. Whatever stands inside a
    hidden element, such as a drawing or a form field, leaves the text around
    it as it is.
    """

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.names, self.main = [-1], ["html"], [[]], [False]
        self.text: list[list[str] | None] = [None]
        self.linked, self.size = [0], [0]
        self.open: list[tuple[str, int]] = []
        self.hidden = self.links = 0
        self.run = -1
        self.feed(html)
        self.close()
        for node in range(len(self.parent) - 1, 0, -1):
            self.size[self.parent[node]] += self.size[node]
            self.linked[self.parent[node]] += self.linked[node]

    def add(self, tag: str, names: list[str], main: bool, text: list[str] | None) -> int:
        above = next((node for _, node in reversed(self.open) if node >= 0), 0)
        for values, value in ((self.parent, above), (self.tag, tag), (self.names, names), (self.main, main or self.main[above]),
                              (self.text, text), (self.linked, 0), (self.size, 0)):
            values.append(value)
        return len(self.parent) - 1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_ONLY:
            self.end_head()
        if tag not in INLINE and tag not in HIDDEN and not self.hidden:
            self.run = -1
            self.end_siblings(tag)
        if tag in VOID:
            return
        node = -1
        if tag in HIDDEN:
            self.hidden += 1
        elif tag not in INLINE and not self.hidden:
            given = dict(attrs)
            names = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(
                given.get(k) or "" for k in ("class", "id", "role"))).lower())
            node = self.add(tag, names, "data-main" in given, None)
        self.links += tag == "a"
        self.open.append((tag, node))

    def end_head(self) -> None:
        """Visible content ends a head that was left open."""
        if self.open and self.open[-1][0] == "head":
            self.shut(len(self.open) - 1)

    def end_siblings(self, tag: str) -> None:
        """A new block ends an open paragraph; a new list item or cell ends the one before."""
        ends = SIBLINGS.get(tag, {"p"}) | {"p"}
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in ends:
                self.shut(at)
            elif self.open[at][0] in SCOPES:
                break

    def shut(self, at: int) -> None:
        for tag, node in self.open[at:]:
            if node >= 0:
                self.run = -1
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[at:]

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in FOREIGN and not self.hidden:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in HIDDEN and not self.hidden:
            self.run = -1
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.shut(at)
                return
            if tag in INLINE and (self.open[at][1] >= 0 or self.open[at][0] in HIDDEN):
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if self.hidden or (self.run < 0 and not data.strip()):
            return
        if self.run < 0:
            self.run = self.add("text", [], False, [])
        self.text[self.run].append(data)
        size = len(data.split())
        self.size[self.run] += size
        self.linked[self.run] += size * (self.links > 0)

    def traits(self, node: int) -> list[str]:
        """What is seen of a node: tag, names, amount of text and share of linked text."""
        size = self.size[node]
        return [f"tag {self.tag[node]}", f"size {size.bit_length()}", f"links {4 * self.linked[node] // size if size else '-'}",
                *(f"name {x}" for x in dict.fromkeys(self.names[node]))]


class Model:
    """Log-probabilities of states given the parent's state, and of traits given the state."""

    def __init__(self, pages: Iterable[str]) -> None:
        steps, seen, states, values = Counter(), Counter(), Counter(), {}
        for html in pages:
            tree = Tree(html)
            main = [size * own for size, own in zip(tree.size, tree.main)]
            for node in range(len(main)):
                if tree.text[node] is None:
                    main[node] = 0
            for node in range(len(main) - 1, 0, -1):
                main[tree.parent[node]] += main[node]
            state = [AROUND if not m else ARTICLE if m == size else MIXED for m, size in zip(main, tree.size)]
            for node in range(1, len(state)):
                if tree.size[node]:
                    steps[state[tree.parent[node]], state[node]] += 1
                    states[state[node]] += 1
                    for trait in tree.traits(node):
                        seen[trait, state[node]] += 1
                        values.setdefault(trait.split()[0], set()).add(trait)
        above = Counter()
        for (parent, _), n in steps.items():
            above[parent] += n
        self.step = [[math.log((steps[a, b] + SMOOTHING) / (above[a] + 3 * SMOOTHING)) for b in STATES] for a in STATES]
        self.trait = {t: [math.log((seen[t, s] + SMOOTHING) / (states[s] + len(values[t.split()[0]]) * SMOOTHING)) for s in STATES]
                      for kinds in values.values() for t in kinds}

    def article_probability(self, tree: Tree) -> list[float]:
        """Probability of each node being article text, by sum-product over the whole tree."""
        count = len(tree.parent)
        own = [[0.0] * 3 for _ in range(count)]
        for node in range(1, count):
            for trait in tree.traits(node):
                for s, value in enumerate(self.trait.get(trait, ())):
                    own[node][s] += value
            if tree.text[node] is not None:
                own[node][MIXED] = -1e9
        up = [[0.0] * 3 for _ in range(count)]
        for node in range(count - 1, 0, -1):
            above = own[tree.parent[node]]
            for a in STATES:
                up[node][a] = log_sum(self.step[a][b] + own[node][b] for b in STATES)
                above[a] += up[node][a]
        down, out = [[0.0] * 3 for _ in range(count)], [0.0] * count
        down[0] = [-1e9, -3.0, 0.0]
        for node in range(count):
            if node:
                parent = tree.parent[node]
                rest = [down[parent][a] + own[parent][a] - up[node][a] for a in STATES]
                down[node] = [log_sum(rest[a] + self.step[a][b] for a in STATES) for b in STATES]
                top = max(down[node])
                down[node] = [x - top for x in down[node]]
            total = [down[node][s] + own[node][s] for s in STATES]
            out[node] = math.exp(total[ARTICLE] - log_sum(total))
        return out

    def main_text(self, html: str) -> str:
        """The article's text runs in page order, each with single spaces, joined by one space."""
        tree = Tree(html)
        chosen = self.article_probability(tree)
        runs = (" ".join("".join(text).split()) for text, p in zip(tree.text, chosen) if text is not None and p >= 0.5)
        return " ".join(x for x in runs if x)


def log_sum(values: Iterable[float]) -> float:
    values = list(values)
    top = max(values)
    return top + math.log(sum(math.exp(x - top) for x in values))


def main_text(html: Column, model: Model) -> Column:
    """The main text of a column of pages, read in full; null or text-free pages give an empty text."""
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([model.main_text(page.as_py() or "") for page in pages], pa.string())

    extract.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    return F.arrow_udf(extract, StringType())(html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, root, "pages")
    return pages.select("page_id", "url", main_text(F.col("html"), Model(example_pages())).alias("text")).select(
        "*", F.length("text").cast("long").alias("n_chars"))
