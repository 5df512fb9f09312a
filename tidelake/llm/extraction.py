"""Main text of web pages by the consensus of their host.

Pages of a host share a template. Every page scores its containers by the text they
hold outside links; per host, Spark sums these votes over generalised tag-and-class
paths; each page is then extracted again at the paths its host agreed on. A page on
which no agreed path occurs falls back to its own best container. The text is taken from
the whole article around the path, so its heading, introduction and other blocks stay.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.joins import bounded_broadcast
from tidelake.llm.storage import stored

CONTAINERS = frozenset("article body center details div fieldset main section table tbody td tr".split())
# Elements whose text is never part of an article.
DROPPED = frozenset(
    "applet aside audio button canvas dialog footer head header iframe input menu nav noscript object option "
    "script select style svg template textarea title video".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
# Classes, ids and roles of menus, notices, adverts, sidebars and reader comments: whole names made
# of these words, also with words for a place or a box. So "has-sidebar" or "article-header" is none.
COMMENTS = r"comments?|disqus|replies|responses"
_WORDS = (
    rf"{COMMENTS}|ads?|advert\w*|banner|breadcrumbs?|consent|cookies?|footer|header|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|pagination|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widget"
)
_PLACES = (
    r"area|bar|block|bottom|box|buttons?|container|content|global|inner|items?|left|links?|list|main|mobile|outer|page|"
    r"panel|posts?|primary|readers?|right|secondary|section|site|slot|top|users?|visitors?|wrap|wrapper|\d+"
)
BOILERPLATE = re.compile(rf"(?:^|\s)(?:(?:{_PLACES})[_-]+)*(?:{_WORDS})(?:[_-]+(?:{_WORDS}|{_PLACES}))*(?:$|\s)", re.IGNORECASE)
READER_COMMENTS = re.compile(rf"(?:^|[\s_-])(?:{COMMENTS})(?:$|[\s_-])", re.IGNORECASE)
# Of the paths voted for on a host, those with at least this share of its votes are tried, most votes first.
PATH_SHARE = 0.05
# Text directly in the body belongs to the article if it is at least this share of the page's text.
BODY_SHARE = 0.1


class PageText(HTMLParser):
    """Text of a page by container, with everything that is not article text left out."""

    def __init__(self, html: str, kept: frozenset[int] = frozenset()):
        """``kept`` numbers the elements named like boilerplate that are part of the article."""
        super().__init__(convert_charrefs=True)
        self.kept = kept
        self.named: list[int] = []  # text outside links in each element named like boilerplate
        self.inside: list[int] = []  # the open ones among them
        self.comments: set[int] = set()
        self.furniture, self.size = 0, 0  # open elements that never hold article text; text outside them and links
        # Tag, container entered, text dropped inside, number if named like boilerplate.
        self.open: list[tuple[str, int | None, bool, int | None]] = []
        self.paths: list[str] = []  # of each container
        self.tags: list[str] = []
        self.parents: list[int] = []
        self.parts: list[tuple[int, str]] = []  # container, text
        self.votes: dict[int, float] = defaultdict(float)
        self.own: dict[int, int] = defaultdict(int)  # text directly in a container
        self.here, self.dropping, self.links = -1, 0, 0
        self.feed(html)
        self.close()

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.parts.append((self.here, " "))
        if tag in VOID:
            return
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        number = None
        # A form is boilerplate unless, as on some sites, it wraps the whole page.
        if tag == "form" or (names and tag != "body" and tag not in DROPPED and BOILERPLATE.search(names)):
            number = len(self.named)
            self.named.append(0)
            self.inside.append(number)
            if READER_COMMENTS.search(names):
                self.comments.add(number)
        dropped = tag in DROPPED or (number is not None and number not in self.kept)
        self.furniture += tag in DROPPED
        container = None
        if tag in CONTAINERS:
            classes = sorted({re.sub(r"\d+", "", c) for n, v in attrs if n == "class" for c in (v or "").split()})
            step = ".".join([tag, *filter(None, classes)])
            container, parent = len(self.paths), self.here
            self.paths.append(f"{self.paths[parent]}/{step}" if parent >= 0 else step)
            self.tags.append(tag)
            self.parents.append(parent)
            self.here = container
        self.open.append((tag, container, dropped, number))
        self.dropping += dropped
        self.links += tag == "a"

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.parts.append((self.here, " "))
        # An end tag closes what is still open inside its element, but never reaches out of
        # the nearest container, unless it closes one itself.
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                break
            if self.open[at][1] is not None and tag not in CONTAINERS and tag not in DROPPED:
                return
        else:
            return
        for name, container, dropped, number in self.open[at:]:
            self.dropping -= dropped
            self.furniture -= name in DROPPED
            if number is not None:
                self.inside.remove(number)
            self.links -= name == "a"
            if container is not None and self.here >= container:
                self.here = self.parents[container]
        del self.open[at:]

    def handle_data(self, data):
        size = 0 if self.links else len(data.strip())
        if not self.furniture:
            self.size += size
            for number in self.inside:
                self.named[number] += size
        if self.dropping:
            return
        self.parts.append((self.here, data))
        if size and self.here >= 0:
            self.own[self.here] += size
            self.votes[self.here] += size
            if self.parents[self.here] >= 0:
                self.votes[self.parents[self.here]] += size / 2

    def best_path(self) -> tuple[str | None, float]:
        """The path whose containers hold most text, a parent counting half of its children's."""
        by_path: dict[str, float] = defaultdict(float)
        for container, score in self.votes.items():
            by_path[self.paths[container]] += score
        return max(by_path.items(), key=lambda item: (item[1], item[0]), default=(None, 0.0))

    def articles_at(self, path: str) -> set[int]:
        """Containers of the articles that the containers at ``path`` are part of.

        Sections, or the cells of a table, lie together in their nearest common container below
        the body. An article goes on outwards to its ``article`` element, and to any container
        that has text of its own.
        """
        around = []
        for container, own in enumerate(self.paths):
            if own == path:
                chain = [container]
                while self.parents[chain[-1]] >= 0:
                    chain.append(self.parents[chain[-1]])
                around.append(chain[::-1])
        common = [same[0] for same in zip(*around, strict=False) if len(set(same)) == 1]
        if common and self.tags[common[-1]] != "body":
            around = [common]
        return {next((c for c in chain if self._is_article(c)), chain[-1]) for chain in around}

    def _is_article(self, container: int) -> bool:
        least = BODY_SHARE * sum(self.own.values()) if self.tags[container] == "body" else 0
        return self.tags[container] == "article" or self.own.get(container, 0) > least

    def text_at(self, path: str | None) -> str:
        """Text of the articles at ``path`` in page order; of the whole page without a path."""
        articles = self.articles_at(path) if path is not None else set()
        inside = [path is None]  # of the container before the first: the page itself
        for container, parent in enumerate(self.parents):
            inside.append(container in articles or inside[parent + 1])
        return " ".join("".join(text if inside[container + 1] else " " for container, text in self.parts).split())


def read_page(html: str) -> PageText:
    """The page without boilerplate. An element that holds most of the text outside links is
    none, whatever its name; only reader comments may outweigh an article."""
    page = PageText(html)
    kept = frozenset(n for n, size in enumerate(page.named) if 2 * size > page.size and n not in page.comments)
    return PageText(html, kept) if kept else page


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(host, *read_page(html).best_path()) for host, html in zip(batch["host"], batch["html"], strict=True)]
        yield pd.DataFrame(rows, columns=["host", "path", "score"]).dropna(subset=["path"])


def _texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = []
        for html, agreed in zip(batch["html"], batch["paths"], strict=True):
            page = read_page(html)
            there = set(page.paths)
            found = (page.text_at(path) for path in (agreed if agreed is not None else ()) if path in there)
            texts.append(next(filter(None, found), None) or page.text_at(page.best_path()[0]))
        yield batch[["page_id", "url"]].assign(text=texts).astype({"page_id": "Int64"})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as page_id, url, text and n_chars (code points).

    Character references are decoded, white space becomes single blanks, and blocks
    follow each other in page order. A null or empty page gives an empty text; pages
    without a host agree among themselves; repeated rows and null ids are kept; other
    columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"), host.alias("host")
    )
    votes = rows.select("host", "html").mapInPandas(_votes, "host string, path string, score double")
    totals = votes.groupBy("host", "path").agg(F.sum("score").alias("score"))
    share = F.col("score") / F.sum("score").over(Window.partitionBy("host"))
    agreed = (
        totals.withColumn("share", share)
        .where(F.col("share") >= PATH_SHARE)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list(F.struct("share", "path")), asc=False)["path"].alias("paths"))
    )
    hosts = bounded_broadcast(stored(agreed, "host-paths"))
    texts = rows.join(hosts, "host", "left").select("page_id", "url", "html", "paths").mapInPandas(
        _texts, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))
