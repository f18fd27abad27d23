"""Main text of web pages by composite text density.

Every node of a page's tree gets a density: characters per tag, lowered by the share of its text that stands in
links. The node whose children's densities sum highest holds the article or its largest part; the least density
between it and the body is the bar that other parts must reach to belong to it. Beside that part, thinner blocks
of running text, such as headings and short sections, belong to it too; blocks of links do not. Parts that name themselves as menus, adverts,
notices, forms or comments are left out before densities are taken, unless they wrap the article itself.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rb rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr img".split())
#: Elements that never hold an article.
NO_TEXT = frozenset(
    "head title script style noscript template button select textarea input iframe object embed svg canvas audio video map".split())
LEFT_OUT = frozenset("nav footer aside form menu dialog".split())
LEFT_OUT_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar form".split())
#: Words in a class or id that mark a part as not belonging to the article.
LEFT_OUT_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation "
    "menu breadcrumb breadcrumbs sidebar footer cookie cookies consent gdpr notice notices notification popup modal overlay "
    "newsletter subscribe signup login comment comments disqus reply replies share sharing social related recommended widget".split())
#: Those of them whose text can be longer than the article's.
LONG_NAMES = frozenset("comment comments disqus reply replies cookie cookies consent gdpr".split())
#: How a part is marked: as the page's text; as left out unless it wraps the article, which hidden parts and those with
#: long names do only if there is hardly any text beside them; as left out always.
TEXT, CLUTTER, HIDDEN, LONG_CLUTTER, NEVER = range(5)
#: Elements that a new one of the same kind closes, with the elements that keep it open.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
ARTICLE = frozenset(("article", "main"))
#: Elements made for running text.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure section".split())
_hidden = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
#: Class names such as has-sidebar or no-comments, which tell how a part is laid out, not what it is.
_layout = re.compile(r"(?:^|(?<=[\s_-]))(?:no|has|with|without)[_-]\S*", re.IGNORECASE)
_names = re.compile(r"[A-Za-z]+")


class _Node:
    __slots__ = ("tag", "parent", "mark", "in_article", "out", "chars", "tags", "link_chars", "link_tags", "sum", "link", "density", "own",
                 "own_links", "prose")

    def __init__(self, tag: str, parent: int, mark: int, link: bool):
        self.tag, self.parent, self.mark, self.link, self.out = tag, parent, mark, link, False
        self.chars = self.tags = self.link_chars = self.link_tags = self.own = self.own_links = 0
        self.prose = tag in PROSE
        self.sum = self.density = 0.0


class _Page(HTMLParser):
    """The page as nodes in page order, and its text as (node, string) in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [_Node("#page", -1, TEXT, False)]
        self.nodes[0].in_article = False
        self.open = [0]
        self.open_tags: Counter[str] = Counter()
        self.texts: list[tuple[int, str]] = []

    def _mark(self, tag: str, attrs: list) -> int:
        if tag in NO_TEXT:
            return NEVER
        if tag in LEFT_OUT:
            return CLUTTER
        inside = self.nodes[self.open[-1]].in_article
        if tag == "header" and not inside:
            return CLUTTER
        if tag in ARTICLE or tag in ("html", "body"):
            return TEXT
        given = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "style", "hidden", "aria-hidden")}
        if not given:
            return TEXT
        names = {n.lower() for n in _names.findall(_layout.sub(" ", f"{given.get('class', '')} {given.get('id', '')}"))}
        if names & LONG_NAMES:
            return LONG_CLUTTER
        if "hidden" in given or given.get("aria-hidden") == "true" or _hidden.search(given.get("style", "")):
            return HIDDEN
        if given.get("role", "").lower() in LEFT_OUT_ROLES or names & LEFT_OUT_NAMES or "header" in names and not inside:
            return CLUTTER
        return TEXT

    def leave_out(self) -> None:
        """Set `out` for all nodes in marked parts, except for parts around the article or most of the page's text."""
        nodes = self.nodes
        part, article = [0] * len(nodes), [0] * len(nodes)
        for k, node in enumerate(nodes[1:], 1):
            above = part[node.parent]
            part[k] = above if nodes[above].mark == NEVER or node.mark == TEXT else k
            article[k] = article[node.parent] or k * (node.tag in ARTICLE)
        sizes, lengths = [0] * len(nodes), [0] * len(nodes)
        for at, text in self.texts:
            n = len(text) - text.count(" ")
            sizes[part[at]] += n
            if nodes[part[at]].mark != NEVER:
                lengths[article[at]] += n

        def free(k: int) -> None:
            while k > 0:
                if nodes[k].mark != TEXT:
                    nodes[k].mark = TEXT
                    sizes[0] += sizes[k]
                    sizes[k] = 0
                k = nodes[k].parent

        def free_largest(*marks: int) -> None:
            largest = max((k for k, node in enumerate(nodes) if node.mark in marks), key=lambda k: (sizes[k], -k), default=0)
            if largest and sizes[largest] > sizes[0] * (1 if nodes[largest].mark == CLUTTER and not found else 10):
                free(largest)

        articles = [k for k in set(article) if k and nodes[part[k]].mark != NEVER]
        found = any(lengths[k] and not part[k] for k in articles)
        free_largest(CLUTTER, HIDDEN)
        # Articles in clutter can also be teasers or comments beside a longer text that has no such element.
        if articles:
            longest = max(articles, key=lambda k: (nodes[k].tag == "main", lengths[k], -k))
            if nodes[longest].tag == "main" or sizes[0] <= 2 * lengths[longest]:
                free(longest)
        free_largest(LONG_CLUTTER)
        for node in nodes[1:]:
            node.out = nodes[node.parent].out or node.mark != TEXT

    # The parser sees the whole page at once, so a tag or comment that doesn't end takes all that follows.

    def parse_starttag(self, i: int) -> int:
        return self.or_all(super().parse_starttag(i))

    def parse_endtag(self, i: int) -> int:
        return self.or_all(super().parse_endtag(i))

    def parse_comment(self, i: int, report: bool = True) -> int:
        return self.or_all(super().parse_comment(i, report))

    def or_all(self, end: int) -> int:
        return len(self.rawdata) if end < 0 else end

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Sections such as <![if x]> are comments up to the next '>'."""
        return self.parse_bogus_comment(i, report)

    def close_from(self, depth: int) -> None:
        self.open_tags.subtract(self.nodes[k].tag for k in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            ends, within = CLOSES.get(tag, ({"p"}, {"table", "td", "th", "li", "object", "button"}))
            for depth in range(len(self.open) - 1, 0, -1) if any(self.open_tags[name] for name in ends) else ():
                name = self.nodes[self.open[depth]].tag
                if name in within:
                    break
                if name in ends and tag != "br":
                    self.close_from(depth)
                    break
        parent = self.open[-1]
        above = self.nodes[parent]
        if tag not in INLINE:
            self.texts.append((parent, " "))
        node = _Node(tag, parent, self._mark(tag, attrs), above.link or tag == "a")
        node.in_article = above.in_article or tag in ARTICLE
        self.nodes.append(node)
        if tag not in VOID:
            self.open.append(len(self.nodes) - 1)
            self.open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1) if self.open_tags[tag] else ():
            if self.nodes[self.open[depth]].tag == tag:
                self.close_from(depth)
                break
        if tag not in INLINE:
            self.texts.append((self.open[-1], " "))

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], data))


def _density(node: _Node, body: _Node) -> float:
    """Characters per tag, times a logarithm that falls as links take a larger part of the text."""
    if not node.chars:
        return 0.0
    plain, links = max(node.chars - node.link_chars, 1), max(node.link_chars, 1)
    tags, link_tags = max(node.tags, 1), max(node.link_tags, 1)
    base = math.log(node.chars / plain * node.link_chars + body.link_chars / max(body.chars, 1) * node.chars + math.e)
    return node.chars / tags * math.log(max(node.chars / links * tags / link_tags, 1.0) + 1e-9) / max(math.log(base), 1.0)


def _surroundings(nodes: list[_Node], path: list[int]) -> set[int]:
    """Parts of the page beside `path`, which leads from the article's largest part up to the body, that belong to it.

    A node of the path itself stands for the text right in it.
    """
    bar = min((nodes[k].density for k in path if nodes[k].parent >= 0 and nodes[k].density), default=0.0)
    above, passed, found, on_path = set(path[1:]), set(), set(), set(path)
    loose = {k for k in above if nodes[k].own and 2 * nodes[k].own_links <= nodes[k].own}
    for k, node in enumerate(nodes):
        if node.out or not node.chars or k in on_path or node.parent not in above and node.parent not in passed:
            continue
        running = 2 * node.link_chars <= node.chars and (node.prose or node.tag in INLINE and node.parent in loose)
        if node.density >= bar or running and node.parent in above:
            found.add(k)
        else:
            passed.add(k)
    return found | loose


def main_text(html: str) -> str:
    """The article of one page as text: blocks in page order, joined by one space; empty if there is none."""
    page = _Page()
    page.feed(html)
    page.close()
    page.leave_out()
    nodes = page.nodes
    for at, text in page.texts:
        if not nodes[at].out and (n := len(text) - text.count(" ")):
            nodes[at].chars += n
            nodes[at].link_chars += n * nodes[at].link
            nodes[at].own += n
    for node in reversed(nodes[1:]):
        if not node.out:
            above = nodes[node.parent]
            above.chars += node.chars
            above.link_chars += node.link_chars
            above.tags += node.tags + 1
            above.link_tags += node.link_tags + (node.tag == "a")
            above.prose |= node.prose and node.chars > 0
            if node.tag in INLINE:
                above.own += node.chars
                above.own_links += node.link_chars
    body = next((n for n in nodes if n.tag == "body"), nodes[0])
    for node in nodes[1:]:
        if not node.out:
            node.density = _density(node, body)
            nodes[node.parent].sum += node.density
    best = max(range(len(nodes)), key=lambda k: (not nodes[k].out and nodes[k].chars > 0, nodes[k].sum, -k))
    path = [best]
    while path[-1] > 0 and nodes[path[-1]].tag != "body":
        path.append(nodes[path[-1]].parent)
    # The article's own element, if the page has one, holds its title and short blocks.
    named = [k for k in path if nodes[k].tag in ARTICLE]
    top = named[0] if named else best
    around, above = (set(), set()) if named else (_surroundings(nodes, path), set(path[1:]))
    inside: list[bool] = []
    for k, node in enumerate(nodes):
        inside.append(not node.out and (k == top or k in around or k > 0 and inside[node.parent] and node.parent not in above))
    chosen = "".join(text if inside[at] else " " for at, text in page.texts if not nodes[at].out)
    return " ".join(chosen.split())


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of `pages`, which has page_id, url and html.

    A null or empty page has an empty text; broken markup is read as browsers would, as far as it goes. Repeated
    rows and null ids are kept as they are; an empty table gives no rows.
    """
    def extract(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["text"] = [main_text(html) for html in frame["html"]]
            yield frame[["page_id", "url", "text"]]

    rows = pages.select(F.col("page_id").cast("string").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInPandas(extract, "page_id string, url string, text string").select(
        F.col("page_id").cast("long").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))
