"""Extract the main text of web pages with boosted trees over the page's elements.

Each block element is described by its subtree's text, links and tags, its attributes, depth and
siblings. Trees give the probability that it holds article text. A decoding over the whole page then
keeps the most probable set of elements in which nothing is kept below an element that is dropped.

The trees are fitted to page layouts made up from the parts that web pages have, with the usual
element names and classes or without any, so the elements that hold the article are known.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesbay.llm.boosting import Trees, fit
from seriesbay.llm.tokens import slices
from seriesbay.sources.tables import table_path

#: Elements that stay within a line of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
SILENT = set("head script style noscript template title svg iframe object select textarea button canvas audio video math".split())
#: Elements that can stand in a page's head; any other one ends it, as its end tag may be left out.
IN_HEAD = set("head html base basefont bgsound link meta title style script noscript noframes template".split())
#: Elements of other markup languages, which a slash in their tag closes.
FOREIGN = {"svg", "math"}
#: Elements that end an open one of the same kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words of classes, ids and roles, and element names, that tell what an element is for.
ARTICLE = set("article main content post entry story body text page".split())
BESIDE = set(
    "nav navigation menu breadcrumb breadcrumbs header masthead topbar footer bottom aside sidebar widget rail ad ads advert adverts advertisement "
    "sponsor sponsored promo banner notice cookie cookies consent gdpr alert popup modal overlay newsletter subscribe signup share social related "
    "recommended comment comments reply replies discussion disqus form login search pagination pager copyright".split()
)
_WORDS = re.compile("[a-z]+")
_MARKS = re.compile("[.,;:!?]")
#: A tag that the end of the page cuts off.
_CUT_OFF = re.compile("<[A-Za-z/!][^<>]*$")


class Page(HTMLParser):
    """A page's block elements in order, with sums over their subtrees, and its blocks of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.own, self.wanted = ["body"], [-1], [(0, 0)], [False]
        # Per element and its subtree: characters, characters in links, elements, punctuation marks.
        self.sums = [[0, 0, 1, 0]]
        self.blocks: list[tuple[int, str]] = []
        self.open, self.node, self.links, self.silent = [("", 0)], 0, 0, []
        self.line: list[str] = []
        self.feed(_CUT_OFF.sub("", html))
        self.close()
        self._end_line()

    def handle_starttag(self, tag, attrs):
        if self.silent == ["head"] and tag not in IN_HEAD:
            self.silent.clear()
        if self.silent:
            if tag in SILENT and tag not in VOID:
                self.silent.append(tag)
            return
        self.sums[self.node][2] += 1
        if tag == "br":
            self.line.append(" ")
        elif tag == "a":
            self.links += 1
            self.open.append((tag, self.node))
        elif tag in VOID or tag in ("html", "body"):
            pass
        elif tag in SILENT:
            self.silent.append(tag)
        elif tag in INLINE:
            self.open.append((tag, self.node))
        else:
            self._end_line()
            self._close_for(tag)
            names = {word for name, value in attrs if value and name in ("class", "id", "role") for word in _WORDS.findall(value.lower())} | {tag}
            self.tags.append(tag)
            self.parents.append(self.node)
            self.own.append((int(not names.isdisjoint(ARTICLE)), int(not names.isdisjoint(BESIDE))))
            self.wanted.append(("data-wanted", "") in attrs)
            self.sums.append([0, 0, 1, 0])
            self.node = len(self.tags) - 1
            self.open.append((tag, self.node))

    def _close_for(self, tag: str) -> None:
        """A block ends an open paragraph, and a list item or table cell the one before it."""
        ends = CLOSES.get(tag, set()) | {"p"}
        for place in range(len(self.open) - 1, 0, -1):
            name = self.open[place][0]
            if name in ends:
                self._leave(place)
                return
            if name not in INLINE:
                return

    def _leave(self, place: int) -> None:
        self.links -= sum(name == "a" for name, _ in self.open[place:])
        del self.open[place:]
        self.node = self.open[-1][1]

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in FOREIGN:
            self.silent.pop()

    def handle_endtag(self, tag):
        if self.silent:
            if tag in self.silent:
                del self.silent[len(self.silent) - 1 - self.silent[::-1].index(tag) :]
            return
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place][0] == tag:
                if tag not in INLINE:
                    self._end_line()
                self._leave(place)
                return
            if tag in INLINE and self.open[place][0] not in INLINE:
                return

    def handle_data(self, data):
        if self.silent == ["head"] and data.strip():
            self.silent.clear()
        if not self.silent:
            self.line.append(data)
            if self.links:
                self.sums[self.node][1] += len(data)

    def _end_line(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line = []
        if text:
            self.blocks.append((self.node, text))
            self.sums[self.node][0] += len(text)
            self.sums[self.node][3] += len(_MARKS.findall(text))

    def features(self) -> np.ndarray:
        """One row per element."""
        parents = self.parents
        sums = [list(x) for x in self.sums]
        above = [(0, 0, 0)]
        children: list[int] = [0] * len(parents)
        turn = [0] * len(parents)
        before = [0] * len(parents)
        same: dict[tuple[int, str], int] = {}
        for i in range(1, len(parents)):
            up = parents[i]
            depth, good, bad = above[up]
            above.append((depth + 1, good or self.own[up][0], bad or self.own[up][1]))
            turn[i] = children[up]
            children[up] += 1
            same[up, self.tags[i]] = same.get((up, self.tags[i]), 0) + 1
        for i in range(len(parents) - 1, 0, -1):
            up, own = sums[parents[i]], sums[i]
            for k in range(4):
                up[k] += own[k]
        read = 0
        for i, own in enumerate(self.sums):
            before[i] = read
            read += own[0]
        total = np.array(sums, float)
        up = np.maximum(np.array(parents), 0)
        siblings = np.array(children, float)[up]
        chars, linked = total[:, 0], np.minimum(1, total[:, 1] / np.maximum(total[:, 0], 1))
        kinds = np.array([(t == "p", t[0] == "h" and t[1:].isdigit(), t in ("li", "ul", "ol"), t in ("article", "main")) for t in self.tags], float)
        return np.column_stack(
            [
                np.array(above, float), np.array(self.own, float), kinds, np.log1p(chars), linked, np.log1p(total[:, 2]), np.log1p(chars / total[:, 2]),
                total[:, 3] / np.maximum(chars, 1), np.log1p(siblings), np.array(turn) / np.maximum(siblings, 1),
                np.array([same.get((p, t), 1) for p, t in zip(parents, self.tags, strict=True)]) / np.maximum(siblings, 1),
                np.log1p(chars[up]), linked[up], np.array(before) / max(1, read),
            ]
        )

    def labels(self) -> np.ndarray:
        """Elements that hold something wanted; only for made-up pages, which mark it."""
        wanted = list(self.wanted)
        for i in range(len(wanted) - 1, 0, -1):
            wanted[self.parents[i]] |= wanted[i]
        return np.array(wanted, float)

    def text(self, chances: np.ndarray) -> str:
        """The blocks of the most probable set of elements that has nothing kept below a dropped one."""
        chances = np.clip(chances, 1e-6, 1 - 1e-6)
        keep, drop = np.log(chances).tolist(), np.log(1 - chances).tolist()
        for i in range(len(keep) - 1, 0, -1):
            keep[self.parents[i]] += max(keep[i], drop[i])
            drop[self.parents[i]] += drop[i]
        kept = [True]
        for i in range(1, len(keep)):
            kept.append(kept[self.parents[i]] and keep[i] > drop[i])
        return "\n\n".join(text for node, text in self.blocks if kept[node])


def _made_up_page(pick: random.Random) -> str:
    """A page layout with known article elements, marked by ``data-wanted``."""
    words = lambda low, high: " ".join("".join(pick.choices("abcdefghij", k=pick.randrange(2, 9))) for _ in range(pick.randint(low, high)))
    sentences = lambda low, high: " ".join(f"{words(2, 16).capitalize()}{pick.choice('...?!')}" for _ in range(pick.randint(low, high)))
    link = lambda low, high: f'<a href="/x">{words(low, high)}</a>'
    named = pick.random() < 0.85

    def element(names: str, content: str, tags: str = "div section") -> str:
        tag = pick.choice(tags.split())
        name = pick.choice(names.split())
        return f'<{tag} {pick.choice(["class", "id"])}="{name}">{content}</{tag}>' if named or tag in ("div", "section") and pick.random() < 0.5 else f"<{tag}>{content}</{tag}>"

    links = lambda low, high: "<ul>" + "".join(f"<li>{link(1, 3)}</li>" for _ in range(pick.randint(low, high))) + "</ul>"
    paragraphs = lambda low, high: "".join(f"<p>{sentences(1, 4)}</p>" for _ in range(pick.randint(low, high)))
    wanted = lambda tag, text: f"<{tag} data-wanted=''>{text}</{tag}>"

    def article() -> str:
        parts = [wanted("h1", words(2, 12))] if pick.random() < 0.8 else []
        for _ in range(pick.choice([1, 2, 3, 5, 8, 15, 30])):
            kind = pick.random()
            if kind < 0.7:
                parts.append(wanted("p", sentences(1, pick.choice([1, 3, 8]))))
            elif kind < 0.8:
                parts.append(f"<p data-wanted=''><b>{sentences(1, 3)}<br>")
            elif kind < 0.86:
                parts.append(wanted(pick.choice(["h2", "h3"]), words(1, 8)))
            elif kind < 0.92:
                parts.append("<ul data-wanted=''>" + "".join(wanted("li", sentences(1, 2)) for _ in range(pick.randint(2, 5))) + "</ul>")
            elif kind < 0.96:
                parts.append(wanted("blockquote", sentences(1, 3)))
            else:
                parts.append(wanted("p", f"{sentences(1, 2)} {link(1, 4)} {words(1, 9)}."))
            if pick.random() < 0.04:
                parts.append(element("ad advert promo related share newsletter", pick.choice([links(2, 4), sentences(1, 2)]), "div aside"))
        return element("content article post entry-content story main-text", "".join(parts), pick.choice(["article", "main", "div", "div section"]))

    top = [
        element("nav menu navigation main-menu", links(3, 12), "nav div"),
        element("header masthead topbar site-header", words(1, 5) + pick.choice(["", links(2, 6)]), "header div"),
        element("ad ads advert banner sponsored promo", sentences(1, 2), "div aside"),
        element("notice cookie-notice consent alert", sentences(1, 2) + link(1, 2), "div section"),
        element("breadcrumbs breadcrumb", link(1, 2) + " " + link(1, 2), "div nav"),
        element("search login subscribe", f"<label>{words(1, 3)}</label><input>{words(1, 3)}", "form"),
    ]
    bottom = [
        element("comments comment-list discussion reader-comments", "".join(element("comment reply", f"<p>{sentences(1, 3)}</p>", "div li article") for _ in range(pick.randint(1, 8)))),
        element("sidebar widget rail", f"<h3>{words(1, 4)}</h3>" + pick.choice([links(2, 8), paragraphs(1, 3)]), "aside div"),
        element("related recommended", f"<h3>{words(1, 4)}</h3>" + links(2, 6), "div section aside"),
        element("ad ads advert banner sponsored promo", sentences(1, 2), "div aside"),
        element("newsletter subscribe signup", f"<p>{sentences(1, 2)}</p><input>", "form div"),
    ]
    footer = element("footer copyright site-footer bottom", pick.choice([words(2, 14), paragraphs(1, 1), links(2, 8) + words(2, 6)]), "footer footer div")
    before, after = ("".join(pick.sample(some, pick.randint(0, 4))) for some in (top, bottom))
    middle = before + article() + after
    return "<body>" + (f"<div class='wrapper'>{middle}</div>" if pick.random() < 0.3 else middle) + (footer if pick.random() < 0.85 else "") + "</body>"


@lru_cache(maxsize=1)
def learn_layouts(pages: int = 1500) -> Trees:
    """Trees fitted to so many made-up page layouts."""
    pick = random.Random(11)
    found = [Page(_made_up_page(pick)) for _ in range(pages)]
    return fit(np.concatenate([p.features() for p in found]), np.concatenate([p.labels() for p in found]))


def _extracted(batches: Iterator[pa.RecordBatch], trees: Trees) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        pages = [Page(html or "") for html in batch.column("html").to_pylist()]
        rows = [page.features() for page in pages]
        chances = np.split(trees.chances(np.concatenate(rows)), np.cumsum([len(r) for r in rows])[:-1])
        texts = [page.text(chance) for page, chance in zip(pages, chances, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, trees: Trees | None = None) -> DataFrame:
    """The article of every page, without menus, notices, adverts, forms, comments and the like.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Returns ``page_id``,
    ``url`` and ``text``, one row per input row: blocks in page order with an empty line between,
    white space within them as single blanks, character references decoded. Null and empty pages
    and pages without an article give an empty text.
    """
    trees = trees or learn_layouts()
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return pages.mapInArrow(lambda batches: _extracted(batches, trees), "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the ``pages`` table, with its length."""
    found = extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
